"""Table operators: catalog lifecycle, writes, row rewrites and data checks."""
