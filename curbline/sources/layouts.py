"""Zone layouts: named sets of centers that analysts maintain in the ``zone_centers`` table."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.functions.zones import Zones

# The centers form a model that is shipped to every task, so their count is limited at load time.
MAX_CENTERS = 100_000


def load_layouts(
    zone_centers: DataFrame, max_centers: int = MAX_CENTERS
) -> dict[str, Zones]:
    """Load all layouts, keyed by name."""
    rows = zone_centers.select("layout", "zone_no", "longitude", "latitude").take(
        max_centers + 1
    )
    if len(rows) > max_centers:
        raise ValueError(
            f"More than {max_centers} zone centers; load fewer layouts at a time"
        )
    centers = defaultdict(list)
    for layout, *center in rows:
        centers[layout].append(center)
    return {layout: Zones.of(centers[layout]) for layout in sorted(centers)}


def load_layout(
    zone_centers: DataFrame, name: str, max_centers: int = MAX_CENTERS
) -> Zones:
    """Load one layout by name, raising ``ValueError`` if it has no centers."""
    layouts = load_layouts(zone_centers.filter(col("layout") == name), max_centers)
    if name not in layouts:
        raise ValueError(f"Zone layout {name!r} has no centers")
    return layouts[name]
