"""Advanced analytics on orders, products, customers and baskets."""
