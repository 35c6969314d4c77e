"""Column-level helpers: zone-free time arithmetic and plant expressions."""
