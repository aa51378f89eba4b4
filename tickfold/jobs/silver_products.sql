SELECT * FROM topic_products
