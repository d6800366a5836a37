"""Reusable DataFrame operators: versions and copies, checked-broadcast joins, global order, sketches, upserts."""
