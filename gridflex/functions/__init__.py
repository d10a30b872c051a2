"""Column expressions shared by the operators."""

from gridflex.functions.scalar import (
    broken_rules,
    cop,
    cop_factor,
    field_value,
    heat_demand,
    local_time,
    normalise_area,
    normalise_kind,
    parse_wall_time,
    parse_utc_instant,
    price_bin,
    rule_eq,
    rule_ge,
    rule_le,
    round_half_even_1,
    strict_sum,
)
