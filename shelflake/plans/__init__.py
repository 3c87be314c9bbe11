"""Business logic for each layer, implemented as DataFrame transformations."""
