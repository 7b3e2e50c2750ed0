"""Column expressions, plus executor-side helpers for feed decoding and polyline projection."""
