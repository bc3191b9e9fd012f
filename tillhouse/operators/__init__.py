"""DataFrame transformations designed to handle severe data skew from a single hot key."""
