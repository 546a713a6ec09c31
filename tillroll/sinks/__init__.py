"""Output sinks: report files and incrementally updated tables."""
