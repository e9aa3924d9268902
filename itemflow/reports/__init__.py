"""Reports on the item table and its logs, implemented as DataFrame transformations."""
