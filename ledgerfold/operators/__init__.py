"""Reusable table operators: dense surrogate keys for tables of any size and
the integrity rules of the operational schema as Spark jobs."""
