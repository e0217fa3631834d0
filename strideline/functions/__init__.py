"""Column-level helpers: null-safe arithmetic, text cleaning and calendar maths."""
