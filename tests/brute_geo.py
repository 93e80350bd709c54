"""Plain-Python reference geocoder used to check the Spark joins.

Brute force over every edge of every polygon: ray casting with inclusive
edges, Mollweide by bisection, nearest edge by scanning all edges.
"""

from __future__ import annotations

import json
import math

R = 6378137.0


def parse(geometry_type: str, text: str) -> list:
    coords = json.loads(text)
    parts = [coords] if geometry_type == "Polygon" else coords
    out = []
    for rings in parts:
        closed = []
        for ring in rings:
            ring = [tuple(v[:2]) for v in ring]
            if ring and ring[0] != ring[-1]:
                ring = ring + [ring[0]]
            closed.append(ring)
        out.append(closed)
    return out


def edges(parts):
    for rings in parts:
        for ring in rings:
            for a, b in zip(ring, ring[1:]):
                yield a, b


def on_segment(p, a, b) -> bool:
    (px, py), (x1, y1), (x2, y2) = p, a, b
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return (cross == 0 and min(x1, x2) <= px <= max(x1, x2)
            and min(y1, y2) <= py <= max(y1, y2))


def part_contains(rings, p) -> bool:
    px, py = p
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if on_segment(p, (x1, y1), (x2, y2)):
                return True
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def contains(parts, p) -> bool:
    return any(part_contains(rings, p) for rings in parts)


def aux_angle(lat: float) -> float:
    phi = math.radians(lat)
    target = math.pi * math.sin(phi)
    lo, hi = -math.pi, math.pi
    for _ in range(200):
        mid = (lo + hi) / 2
        if mid + math.sin(mid) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def mollweide(lon: float, lat: float) -> tuple[float, float]:
    u = aux_angle(lat)
    x = 2 * math.sqrt(2) / math.pi * R * math.radians(lon) * math.cos(u / 2)
    y = math.sqrt(2) * R * math.sin(u / 2)
    return (0.0 if abs(lat) >= 90 else x), y


def seg_dist(p, a, b) -> float:
    if (a[0], a[1]) > (b[0], b[1]):
        a, b = b, a
    (px, py), (x1, y1), (x2, y2) = p, a, b
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    if len2 == 0:
        return math.sqrt((px - x1) ** 2 + (py - y1) ** 2)
    t = ((px - x1) * dx + (py - y1) * dy) / len2
    if t <= 0:
        return math.sqrt((px - x1) ** 2 + (py - y1) ** 2)
    if t >= 1:
        return math.sqrt((px - x2) ** 2 + (py - y2) ** 2)
    qx, qy = x1 + t * dx, y1 + t * dy
    return math.sqrt((px - qx) ** 2 + (py - qy) ** 2)


def project(parts):
    return [[[mollweide(x, y) for x, y in ring] for ring in rings] for rings in parts]


def distance(parts_m, p_m) -> float:
    if contains(parts_m, p_m):
        return 0.0
    return min(seg_dist(p_m, a, b) for a, b in edges(parts_m))


def named(name) -> bool:
    return name is not None and name != "nan"


def geocode(points, countries, regions):
    """points: (id, lon, lat); countries: (name, parts); regions: (country, name, parts).

    Returns {id: (country, region, country_source, region_source, country_d, region_d)}.
    """
    countries_m = [(n, project(p)) for n, p in countries]
    regions_m = [(c, n, project(p)) for c, n, p in regions]
    out = {}
    for pid, lon, lat in points:
        p = (lon, lat)
        hits = sorted(n for n, parts in countries if contains(parts, p))
        pm = mollweide(lon, lat)
        cd = None
        if hits:
            country, csrc = hits[0], "exact"
        else:
            best = min((distance(parts, pm), n) for n, parts in countries_m)
            cd, country, csrc = best[0], best[1], "nearest"
        rhits = sorted((n, c) for c, n, parts in regions if named(n) and contains(parts, p))
        rd = None
        if rhits:
            region, rsrc = rhits[0][0], "exact"
        else:
            cands = [(distance(parts, pm), n is None, n or "") for c, n, parts in regions_m
                     if c == country]
            if cands:
                best = min(cands)
                rd = best[0]
                region = best[2] if not best[1] and named(best[2]) else None
                rsrc = "nearest" if region is not None else "none"
            else:
                region, rsrc = None, "none"
        out[pid] = (country, region, csrc, rsrc, cd, rd)
    return out
