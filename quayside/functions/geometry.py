"""SQL expressions for planar polygons stored as nested arrays.

A geometry is an array of polygons. A polygon is an array of rings, exterior ring first. A ring is
an array of (x, y) points whose last point repeats the first.
"""

from quayside.functions.fields import FINITE_NUMBER
from quayside.functions.sql import literal
from quayside.functions.text import matches

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _wkt_list_pattern(item_pattern: str, at_least: int = 1) -> str:
    # Possessive quantifiers match iteratively, so long rings cannot overflow the stack.
    return rf"\( *+{item_pattern}(?: *+, *+{item_pattern}){{{at_least - 1},}}+ *+\)"


_POLYGON = _wkt_list_pattern(
    _wkt_list_pattern(f"{FINITE_NUMBER} ++{FINITE_NUMBER}", at_least=4)
)
_SHAPE = f"(?:POLYGON *+{_POLYGON}|MULTIPOLYGON *+{_wkt_list_pattern(_POLYGON)}) *+"
_POLYGON_SEPARATOR = literal(r"\) *\) *,")
_RING_SEPARATOR = literal(r"\) *,")


def point(x: str, y: str) -> str:
    """Build an (x, y) point struct."""
    return f"named_struct('x', {x}, 'y', {y})"


def from_wkt(wkt: str) -> str:
    """Parse POLYGON or MULTIPOLYGON WKT; return null if it is malformed or has an unclosed ring."""
    x, y = (f"double(substring_index(pair, ' ', {index}))" for index in (1, -1))
    points = f"transform(regexp_extract_all(ring, '[-.0-9]+ +[-.0-9]+', 0), pair -> {point(x, y)})"
    rings = f"transform(split(polygon, {_RING_SEPARATOR}), ring -> {points})"
    polygons = f"transform(split({wkt}, {_POLYGON_SEPARATOR}), polygon -> {rings})"
    is_closed = "forall(flatten(shape), ring -> ring[0] = element_at(ring, -1))"
    return f"IF({matches(wkt, _SHAPE)}, get(filter(array({polygons}), shape -> {is_closed}), 0), NULL)"


def vertices(geometry: str) -> str:
    """Return all vertices of a geometry in their original order."""
    return f"flatten(flatten({geometry}))"


def bounds(points: str) -> dict[str, str]:
    """Return the bounding box of an array of points as `min_x`, `max_x`, `min_y` and `max_y`."""
    return {
        f"{agg}_{axis}": f"array_{agg}({points}.{axis})"
        for axis in "xy"
        for agg in ("min", "max")
    }


def box_corners(
    min_x: str, max_x: str, min_y: str, max_y: str
) -> list[tuple[str, str]]:
    """Return a box as a closed counter-clockwise ring, starting at the bottom-left corner."""
    return [
        (min_x, min_y),
        (max_x, min_y),
        (max_x, max_y),
        (min_x, max_y),
        (min_x, min_y),
    ]


def box_wkt(min_x: str, max_x: str, min_y: str, max_y: str) -> str:
    """Format a bounding box as a WKT POLYGON."""
    corners = [
        f"concat({x}, ' ', {y})" for x, y in box_corners(min_x, max_x, min_y, max_y)
    ]
    return f"concat('POLYGON ((', concat_ws(', ', {', '.join(corners)}), '))')"


def _clip_ring(ring: str, axis: str, operator: str, bound: str) -> str:
    """Clip an open ring to a half-plane (Sutherland and Hodgman, CACM 1974)."""
    other_axis = "y" if axis == "x" else "x"
    prev_point = f"element_at({ring}, IF(i = 0, -1, i))"
    slope = f"({prev_point}.{other_axis} - p.{other_axis}) / ({prev_point}.{axis} - p.{axis})"
    intersection = point(
        **{axis: bound, other_axis: f"p.{other_axis} + ({bound} - p.{axis}) * {slope}"}
    )
    prev_inside = f"{prev_point}.{axis} {operator} {bound}"
    return f"""flatten(transform({ring}, (p, i) -> IF(
        p.{axis} {operator} {bound},
        IF({prev_inside}, array(p), array({intersection}, p)),
        IF({prev_inside}, array({intersection}), array())
    )))"""


def clip_to_band(geometry: str, axis: str, low: str, high: str) -> str:
    """Clip a geometry to the range from `low` to `high` on one axis.

    A concave ring that leaves and re-enters the band remains a single ring, connected by zero-area
    segments along the boundary. Rings outside the band are dropped.
    """
    rings = "transform(polygon, ring -> slice(ring, 1, size(ring) - 1))"
    rings = f"transform({rings}, ring -> {_clip_ring('ring', axis, '>=', low)})"
    rings = f"transform({rings}, ring -> {_clip_ring('ring', axis, '<=', high)})"
    polygons = f"filter(transform({geometry}, polygon -> {rings}), polygon -> size(polygon[0]) > 2)"
    closed_rings = "transform(filter(polygon, ring -> size(ring) > 2), ring -> ring || array(ring[0]))"
    return f"transform({polygons}, polygon -> {closed_rings})"


def area(geometry: str) -> str:
    """Compute the area of a geometry excluding holes, regardless of winding order."""
    # Offset y by the ring's first point to preserve precision for tiny rings far from the origin.
    heights = "(ring[i].y - ring[0].y) + (ring[i - 1].y - ring[0].y)"
    trapezoid = f"(ring[i].x - ring[i - 1].x) * ({heights})"
    ring_area = f"abs(aggregate(sequence(1, size(ring) - 1), 0D, (s, i) -> s + {trapezoid})) / 2"
    signed_areas = f"transform(polygon, (ring, n) -> IF(n = 0, 1, -1) * {ring_area})"
    return f"aggregate(flatten(transform({geometry}, polygon -> {signed_areas})), 0D, (s, a) -> s + a)"
