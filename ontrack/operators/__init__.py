"""Reusable DataFrame operators: movements, means, rankings, deduplication,
validity joins, numbering, sketches and distribution fits."""
