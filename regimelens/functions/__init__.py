"""Column-level helpers: parsing, cleaning, labels and display formats."""
