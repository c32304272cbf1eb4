"""Store labels, sort keys, mix bands and marker styles for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    when,
)

from membermix.functions.numbers import clamp, finite_or_default
from membermix.functions.text import null_to_empty

# Labels for the store type codes: regular and digital.
STORE_TYPE_LABELS = {"0": "一般店", "1": "數位店"}

# Map colours for the ten-point mix bands, from 0-10% up to 90-100%.
BAND_COLORS = (
    "#ffffff",
    "#3d0099",
    "#0033cc",
    "#0088ee",
    "#00ccbb",
    "#22dd55",
    "#aaee00",
    "#ffcc00",
    "#ff6600",
    "#ff1111",
)
BAND_COUNT = len(BAND_COLORS)
BAND_WIDTH = 10

# Marker size: daily sales per pixel of radius, and the minimum and maximum radius.
SALES_PER_PIXEL = 15000
MIN_RADIUS = 6.0
MAX_RADIUS = 20.0


def store_type_label(code: Column) -> Column:
    """Map a store type code to its label. Unknown codes pass through and null becomes empty."""
    labels = [
        when(code == known_code, label)
        for known_code, label in STORE_TYPE_LABELS.items()
    ]
    return coalesce(*labels, null_to_empty(code))


def format_address(*parts: Column | str) -> Column:
    """Concatenate town, district and street without separators (Chinese style), skipping nulls."""
    return concat_ws("", *parts)


def store_number(store_id: Column) -> Column:
    """Parse an id's trailing ASCII digits as a double, so any length fits; null if it has none."""
    return _significant_digits(store_id).cast("double")


def store_id_sort_keys(store_id: Column) -> list[Column]:
    """Return sort keys that order ids by exact numeric suffix (nulls last), then by the full id."""
    digits = _significant_digits(store_id)
    return [length(digits).asc_nulls_last(), digits, store_id]


def mix_band(mix: Column) -> Column:
    """Bucket a mix into ten-point bands 0 to 9. A null or non-finite mix maps to band 0."""
    band_index = floor(finite_or_default(mix.cast("double"), 0.0) / BAND_WIDTH)
    return clamp(band_index, 0, BAND_COUNT - 1).cast("int")


def band_color(band: Column) -> Column:
    """Return the map colour for a band."""
    return get(lit(list(BAND_COLORS)), band)


def band_label(band: Column) -> Column:
    """Return the legend label for a band, such as '10 – 20%'."""
    return format_string("%d – %d%%", band * BAND_WIDTH, (band + 1) * BAND_WIDTH)


def marker_radius(
    daily_amount: Column, total_amount: Column, scale: float = SALES_PER_PIXEL
) -> Column:
    """Compute a marker's radius in pixels from daily sales, falling back to total sales."""
    return clamp(
        finite_or_default(daily_amount, finite_or_default(total_amount, 0.0)) / scale,
        MIN_RADIUS,
        MAX_RADIUS,
    )


def bar_width(mix: Column) -> Column:
    """Return the fill percentage of a tooltip's mix bar."""
    return clamp(finite_or_default(mix, 0.0), 0.0, 100.0)


def format_date_range(first_day: Column, last_day: Column) -> Column:
    """Format two dates as a range separated by a full-width tilde."""
    return concat_ws("～", first_day.cast("string"), last_day.cast("string"))


def _significant_digits(store_id: Column) -> Column:
    digits = regexp_extract(store_id, r"(?<![0-9])(?>0*(?=[0-9]))([0-9]++)\z", 1)
    return when(digits != "", digits)
