"""Brute-force planar geometry for tests: ray casting, exhaustive clipping and
exhaustive nearest-edge search over plain Python lists."""

import math


def edges_of(parts):
    for pi, part in enumerate(parts):
        for ring in part:
            for a, b in zip(ring[:-1], ring[1:]):
                yield pi, a, b


def on_segment(p, a, b, tol):
    (x, y), (x1, y1), (x2, y2) = p, a, b
    length = math.hypot(x2 - x1, y2 - y1)
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (abs(cross) <= tol * length and min(x1, x2) - tol <= x <= max(x1, x2) + tol
            and min(y1, y2) - tol <= y <= max(y1, y2) + tol)


def locate(p, parts, tol=1e-9):
    """('inside' | 'boundary' | None) for point p against polygon parts."""
    x, y = p
    on = False
    odd_any = False
    for pi, part in enumerate(parts):
        crossings = 0
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                if on_segment(p, (x1, y1), (x2, y2), tol):
                    on = True
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
        odd_any = odd_any or crossings % 2 == 1
    if on:
        return "boundary"
    return "inside" if odd_any else None


def seg_distance(p, a, b):
    (x, y), (x1, y1), (x2, y2) = p, a, b
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / l2))
    return math.hypot(x - (x1 + t * dx), y - (y1 + t * dy))


def clipped_length(a, b, parts, tol=1e-6):
    """Length of segment a–b inside or on the polygon, by cutting at every edge
    crossing (and collinear overlap ends) and testing piece midpoints."""
    (ax, ay), (bx, by) = a, b
    rx, ry = bx - ax, by - ay
    ts = {0.0, 1.0}
    for _, (qx1, qy1), (qx2, qy2) in edges_of(parts):
        sx, sy = qx2 - qx1, qy2 - qy1
        den = rx * sy - ry * sx
        qpx, qpy = qx1 - ax, qy1 - ay
        if den != 0:
            t = (qpx * sy - qpy * sx) / den
            u = (qpx * ry - qpy * rx) / den
            if 0 <= t <= 1 and 0 <= u <= 1:
                ts.add(t)
        elif qpx * ry - qpy * rx == 0 and rx * rx + ry * ry > 0:
            rr = rx * rx + ry * ry
            t0 = (qpx * rx + qpy * ry) / rr
            t1 = ((qx2 - ax) * rx + (qy2 - ay) * ry) / rr
            for t in (min(t0, t1), max(t0, t1)):
                ts.add(min(1.0, max(0.0, t)))
    ts = sorted(ts)
    total = 0.0
    seglen = math.hypot(rx, ry)
    for t0, t1 in zip(ts[:-1], ts[1:]):
        m = (t0 + t1) / 2
        if locate((ax + m * rx, ay + m * ry), parts, tol) is not None:
            total += (t1 - t0) * seglen
    return total


def area(parts):
    def ring_area(r):
        return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(r, r[1:] + r[:1])) / 2
    return sum(abs(ring_area(p[0])) - sum(abs(ring_area(h)) for h in p[1:]) for p in parts)
