"""Canonical float formatting, so that ``2.50`` and ``25e-1`` compare equal.

Casting a double to a string is not enough: it can use scientific notation, and Java 17 sometimes adds a digit.
"""

from runlens.functions.sql import let


def format_plain_decimal(number: str) -> str:
    """Format ``number`` as the shortest decimal that parses to the same double, with a fraction and no exponent."""
    padded = """
        IF(best.point > 0,
           concat(rpad(best.digits, best.point, '0'), '.', substr(best.digits, best.point + 1)),
           concat('0.', repeat('0', -best.point), best.digits))"""
    plain = rf"regexp_replace({let('best', _shortest_digits(number), padded)}, r'\.\z', '.0')"
    magnitude = f"CASE abs(CAST({number} AS double)) WHEN 0 THEN '0.0' WHEN double('inf') THEN 'inf' ELSE {plain} END"
    return f"concat(IF(startswith({number}, '-'), '-', ''), {magnitude})"


def _shortest_digits(number: str) -> str:
    """Return the fewest significant ``digits`` that round-trip a double, and the decimal ``point`` position."""
    magnitude = f"abs(CAST({number} AS double))"
    # At 15 significant digits any unneeded ones are zeros, except in subnormal doubles, which have less precision.
    precisions = f"sequence(IF({magnitude} < 1e-307, 0, 14), 16)"
    formatted = f"transform({precisions}, places -> format_string(concat('%.', places, 'e'), {magnitude}))"
    # Java 17 can misround the last digit of large doubles, so break ties for those in favour of the original digits.
    original = f"array(lower(trim(LEADING '-' FROM {number})))"
    candidates = f"IF({magnitude} < 1e17, concat({formatted}, {original}), concat({original}, {formatted}))"
    round_trip_candidates = (
        f"filter({candidates}, spelling -> CAST(spelling AS double) = {magnitude})"
    )

    digits = (
        "trim(LEADING '0' FROM replace(substring_index(spelling, 'e', 1), '.', ''))"
    )
    significant = f"trim(TRAILING '0' FROM {digits})"
    exponent = "coalesce(try_cast(split_part(spelling, 'e', 2) AS int), 0)"
    point_position = (
        rf"{exponent} + length({digits}) - length(regexp_extract(spelling, r'\.(\d+)'))"
    )
    ranked = f"struct(length({significant}), rank, {significant} AS digits, {point_position} AS point)"
    return (
        f"array_min(transform({round_trip_candidates}, (spelling, rank) -> {ranked}))"
    )
