"""DataFrame-to-DataFrame transformations on items. None of them reads or writes a caller's files."""
