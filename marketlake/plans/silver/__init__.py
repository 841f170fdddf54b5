"""The Silver layer: typed and cleaned views that are evaluated at query time."""
