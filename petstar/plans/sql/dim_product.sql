-- uses: typed_sales
-- dim_product: one row per distinct attribute tuple, keyed by the SHA-256 of its values joined by U+001F.
SELECT
    sha256(concat_ws(chr(31),
        coalesce(CAST(source_product_id AS VARCHAR), '<null>'),
        coalesce(CAST(name AS VARCHAR), '<null>'),
        coalesce(CAST(category AS VARCHAR), '<null>'),
        coalesce(CAST(price AS VARCHAR), '<null>'),
        coalesce(CAST(stock_quantity AS VARCHAR), '<null>'),
        coalesce(CAST(pet_category AS VARCHAR), '<null>'),
        coalesce(CAST(weight AS VARCHAR), '<null>'),
        coalesce(CAST(color AS VARCHAR), '<null>'),
        coalesce(CAST(size AS VARCHAR), '<null>'),
        coalesce(CAST(brand AS VARCHAR), '<null>'),
        coalesce(CAST(material AS VARCHAR), '<null>'),
        coalesce(CAST(description AS VARCHAR), '<null>'),
        coalesce(CAST(rating AS VARCHAR), '<null>'),
        coalesce(CAST(reviews AS VARCHAR), '<null>'),
        coalesce(CAST(release_date AS VARCHAR), '<null>'),
        coalesce(CAST(expiry_date AS VARCHAR), '<null>'))) AS product_key,
    source_product_id, name, category, price, stock_quantity, pet_category, weight, color, size, brand, material, description, rating, reviews, release_date, expiry_date
FROM (
    SELECT DISTINCT
        sale_product_id AS source_product_id,
        product_name AS name,
        product_category AS category,
        product_price AS price,
        product_quantity AS stock_quantity,
        pet_category AS pet_category,
        product_weight AS weight,
        product_color AS color,
        product_size AS size,
        product_brand AS brand,
        product_material AS material,
        product_description AS description,
        product_rating AS rating,
        product_reviews AS reviews,
        product_release_date AS release_date,
        product_expiry_date AS expiry_date
    FROM typed_sales
)
