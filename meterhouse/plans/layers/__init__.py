"""Build the warehouse layers: staging, core and the star schema."""
