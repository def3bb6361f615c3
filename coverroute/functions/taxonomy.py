"""The route taxonomy: 46 charted route names binned into six categories, the rest ``Other``.

Names match exactly: case and white space are significant, so ``curl`` or ``Slant `` (with a
trailing space) are ``Other``, as are ``Pick``, ``Blocking``, ``Run Fake``, the text ``NULL``
and a null route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route names of each category, as the charting feed spells them.
ROUTE_TAXONOMY: dict[str, tuple[str, ...]] = {
    "Short": ("Curl", "Comeback", "Jerk", "Out", "Over Ball", "Whip"),
    "Vertical": ("Go/Fly", "Fade", "Fade - Back Shoulder", "Seam", "Post", "Corner"),
    "Crossing": ("Drag", "Dig", "Deep Cross", "Slant"),
    "Interior": ("Angle", "Check & Release", "Chip", "Chip - Curl", "Chip - Drag",
                 "Chip - Flat", "Chip - Seam", "Flat - Right", "Flat - Left", "Leak",
                 "Swing - Left", "Swing - Right", "Wheel"),
    "Screen": ("Beneath", "Screen - Beneath", "Screen - Bubble", "Screen - Drag",
               "Screen - Quick", "Screen - RB", "Screen - Shovel", "Screen - TE",
               "Screen - Tunnel", "Jet Sweep Pass", "Quick"),
    "DoubleMove": ("Corner Post", "Post Corner", "Hitch & Go", "Out & Up", "Sluggo",
                   "Stick - Nod"),
}

OTHER = "Other"

# Category order used for the supporting-route counts and their pivot columns.
SUPPORT_CATEGORIES = ("Other", "Short", "Vertical", "Crossing", "Interior", "Screen", "DoubleMove")

# The model frame spells the double-move category with a space.
MODEL_DOUBLE_MOVE = "Double Move"
MODEL_CATEGORIES = ("Other", "Short", "Vertical", "Crossing", "Interior", "Screen", "Double Move")

TAXONOMY_ROUTES: tuple[str, ...] = tuple(r for names in ROUTE_TAXONOMY.values() for r in names)

# Route values that mean the player did not run a pattern of their own.
BLOCKING, RUN_FAKE, PICK = "Blocking", "Run Fake", "Pick"


def route_category(route: Column | str, double_move_label: str = "DoubleMove") -> Column:
    """Bin a route column into its category; anything not in the taxonomy is ``Other``.

    ``isin`` of a null is null, so a null route falls through every branch to ``Other``.
    """
    route = F.col(route) if isinstance(route, str) else route
    expr = None
    for category, names in ROUTE_TAXONOMY.items():
        label = double_move_label if category == "DoubleMove" else category
        cond = route.isin(*names)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER))


def in_taxonomy(route: Column | str) -> Column:
    """True only for the 46 taxonomy names; false for everything else, null included."""
    route = F.col(route) if isinstance(route, str) else route
    return F.coalesce(route.isin(*TAXONOMY_ROUTES), F.lit(False))
