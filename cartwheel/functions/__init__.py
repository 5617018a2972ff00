"""Column expressions shared by the operators (all built from ``pyspark.sql.functions``)."""

from cartwheel.functions.parsing import parse_money, parse_wallclock
from cartwheel.functions.hashing import seeded_bucket, stand_in_id

__all__ = ["parse_money", "parse_wallclock", "seeded_bucket", "stand_in_id"]
