"""Field, dimension and mart specifications of the pet-shop sales model.

Every operator in the package is driven by these declarations, so the retail
model lives in one place: the 50 extract fields and their types, the five
entity dimensions with the order of their hashed attributes, and the sort keys
under which each mart is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 50 fields of a sales extract, in extract order.
EXTRACT_FIELDS: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# Fields parsed as 32-bit integers.
INTEGER_FIELDS: tuple[str, ...] = (
    "customer_age",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "product_reviews",
)

# Fields parsed as DECIMAL(18, scale), with their scale.
DECIMAL_FIELDS: dict[str, int] = {
    "product_price": 2,
    "sale_total_price": 2,
    "product_weight": 3,
    "product_rating": 2,
}

# Fields parsed as M/d/yyyy dates.
DATE_FIELDS: tuple[str, ...] = ("sale_date", "product_release_date", "product_expiry_date")

# Text fields whose blank value means "absent" and becomes NULL after trimming.
BLANK_AS_NULL_FIELDS: tuple[str, ...] = ("customer_postal_code", "seller_postal_code", "store_state")

TEXT_FIELDS: tuple[str, ...] = tuple(
    f for f in EXTRACT_FIELDS if f not in INTEGER_FIELDS and f not in DECIMAL_FIELDS and f not in DATE_FIELDS
)

LINEAGE_FIELDS: tuple[str, ...] = ("source_file", "source_row")


def field_kind(name: str) -> str:
    """Return 'int', 'decimal', 'date' or 'text' for an extract field."""
    if name in INTEGER_FIELDS:
        return "int"
    if name in DECIMAL_FIELDS:
        return "decimal"
    if name in DATE_FIELDS:
        return "date"
    return "text"


@dataclass(frozen=True)
class DimensionSpec:
    """An entity dimension: a hash key over an ordered list of typed attributes.

    ``attributes`` maps each dimension column to the typed-sales column it is
    taken from; their order is the order of the hash input.
    """

    table: str
    key: str
    attributes: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [self.key] + [a for a, _ in self.attributes]

    @property
    def sources(self) -> list[str]:
        return [s for _, s in self.attributes]


DIM_CUSTOMER = DimensionSpec(
    "dim_customer",
    "customer_key",
    (
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("age", "customer_age"),
        ("email", "customer_email"),
        ("country", "customer_country"),
        ("postal_code", "customer_postal_code"),
        ("pet_type", "customer_pet_type"),
        ("pet_name", "customer_pet_name"),
        ("pet_breed", "customer_pet_breed"),
    ),
)

DIM_SELLER = DimensionSpec(
    "dim_seller",
    "seller_key",
    (
        ("first_name", "seller_first_name"),
        ("last_name", "seller_last_name"),
        ("email", "seller_email"),
        ("country", "seller_country"),
        ("postal_code", "seller_postal_code"),
    ),
)

DIM_PRODUCT = DimensionSpec(
    "dim_product",
    "product_key",
    (
        ("source_product_id", "sale_product_id"),
        ("name", "product_name"),
        ("category", "product_category"),
        ("price", "product_price"),
        ("stock_quantity", "product_quantity"),
        ("pet_category", "pet_category"),
        ("weight", "product_weight"),
        ("color", "product_color"),
        ("size", "product_size"),
        ("brand", "product_brand"),
        ("material", "product_material"),
        ("description", "product_description"),
        ("rating", "product_rating"),
        ("reviews", "product_reviews"),
        ("release_date", "product_release_date"),
        ("expiry_date", "product_expiry_date"),
    ),
)

DIM_STORE = DimensionSpec(
    "dim_store",
    "store_key",
    (
        ("name", "store_name"),
        ("location", "store_location"),
        ("city", "store_city"),
        ("state", "store_state"),
        ("country", "store_country"),
        ("phone", "store_phone"),
        ("email", "store_email"),
    ),
)

DIM_SUPPLIER = DimensionSpec(
    "dim_supplier",
    "supplier_key",
    (
        ("name", "supplier_name"),
        ("contact", "supplier_contact"),
        ("email", "supplier_email"),
        ("phone", "supplier_phone"),
        ("address", "supplier_address"),
        ("city", "supplier_city"),
        ("country", "supplier_country"),
    ),
)

ENTITY_DIMENSIONS: tuple[DimensionSpec, ...] = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)

DIM_DATE_COLUMNS: tuple[str, ...] = (
    "date_key",
    "full_date",
    "year",
    "month",
    "day",
    "quarter",
    "iso_week",
    "iso_day_of_week",
    "is_weekend",
)

FACT_COLUMNS: tuple[str, ...] = (
    "sale_key",
    "source_file",
    "source_row",
    "customer_key",
    "seller_key",
    "product_key",
    "store_key",
    "supplier_key",
    "date_key",
    "sale_date",
    "source_customer_id",
    "source_seller_id",
    "source_product_id",
    "quantity",
    "total_price",
)

# The delivered rows as they came, with their lineage.
RAW_TABLE = "mock_data"

# Star tables in load order: dimensions (parents) before the fact (child).
STAR_TABLES: tuple[str, ...] = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "dim_date",
    "fact_sales",
)

MART_NAMES: tuple[str, ...] = (
    "mart_products",
    "mart_customers",
    "mart_time",
    "mart_stores",
    "mart_suppliers",
    "mart_quality",
)

# Storage order of each mart: the order its reports read it in.
MART_SORT_KEYS: dict[str, tuple[str, ...]] = {
    "mart_products": ("product_category", "sales_rank", "product_name"),
    "mart_customers": ("spend_rank", "country", "customer_email"),
    "mart_time": ("period_type", "period_start"),
    "mart_stores": ("revenue_rank", "country", "city", "store_name"),
    "mart_suppliers": ("revenue_rank", "supplier_country", "supplier_name"),
    "mart_quality": ("product_category", "product_name"),
}

# Mart columns that may legitimately be NULL; every other mart column is required.
MART_NULLABLE_COLUMNS: frozenset[str] = frozenset(
    {
        "average_rating",
        "average_reported_review_count",
        "previous_revenue",
        "revenue_change",
        "revenue_change_pct",
        "rating_sales_correlation",
    }
)

UNKNOWN = "unknown"
