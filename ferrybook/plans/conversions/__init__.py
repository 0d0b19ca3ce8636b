"""Full-table previews of the value conversions used by loaders and publishers."""
