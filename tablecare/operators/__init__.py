"""DataFrame operators: each takes a DataFrame (and parameters) and returns a
DataFrame or a small, bounded result.  Row-wise operators are projections with no
shuffle; reports are aggregations combined map-side before any shuffle."""
