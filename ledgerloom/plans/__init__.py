"""The warehouse layers and the queries over them."""
