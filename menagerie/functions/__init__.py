"""Column expressions for derived features and the sink type map."""

from menagerie.functions.features import ceil_div, ratio_to_square, ratio_to_square_f32, row_sum
from menagerie.functions.sink_types import sink_type, sink_type_table

__all__ = [
    "ceil_div",
    "ratio_to_square",
    "ratio_to_square_f32",
    "row_sum",
    "sink_type",
    "sink_type_table",
]
