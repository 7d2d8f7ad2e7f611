"""DataFrame transformations: general-purpose, skew-resistant operators and the stages of the load pipeline."""
