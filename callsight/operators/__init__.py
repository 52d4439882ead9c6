"""The analytics: each function takes a Catalog plus parameters and returns a lazy DataFrame."""
