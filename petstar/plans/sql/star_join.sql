-- uses: fact_sales, dim_product, dim_customer, dim_store, dim_supplier
-- Each fact row with its product, customer, store and supplier attributes (inner matches).
SELECT
    f.sale_key, f.sale_date, f.quantity, f.total_price,
    p.name AS product_name, p.category AS product_category, p.price AS product_price, p.rating AS product_rating, p.reviews AS product_reviews,
    c.email AS customer_email, c.country AS customer_country,
    s.name AS store_name, s.city AS store_city, s.country AS store_country,
    v.name AS supplier_name, v.country AS supplier_country
FROM fact_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_store s ON f.store_key = s.store_key
JOIN dim_supplier v ON f.supplier_key = v.supplier_key
