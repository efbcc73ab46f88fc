"""Column-level building blocks shared by every layer (all JVM-side)."""

from flightlake.functions.typing import typed_int, typed_text, INT_PATTERN
from flightlake.functions.rounding import round_ratio, round_hundredths, hundredths_to_double

__all__ = [
    "typed_int", "typed_text", "INT_PATTERN", "round_ratio", "round_hundredths",
    "hundredths_to_double",
]
