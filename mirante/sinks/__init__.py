"""Writers for delimited exports, dated snapshots and incrementally updated tables."""
