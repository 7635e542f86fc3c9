"""Link analysis operators, implemented as DataFrame transformations."""
