"""Reference ellipsoidal distance for tests: Vincenty's inverse formula on WGS84."""

import math

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty_km(lat1, lon1, lat2, lon2, iterations=200, tol=1e-12):
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(iterations):
        sinlam, coslam = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cosU2 * sinlam, cosU1 * sinU2 - sinU1 * cosU2 * coslam)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * coslam
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cosU1 * cosU2 * sinlam / sin_sigma
        cos2_alpha = 1 - sin_alpha ** 2
        cos2sm = cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha if cos2_alpha else 0.0
        C = F_ / 16 * cos2_alpha * (4 + F_ * (4 - 3 * cos2_alpha))
        prev = lam
        lam = L + (1 - C) * F_ * sin_alpha * (sigma + C * sin_sigma * (cos2sm + C * cos_sigma * (-1 + 2 * cos2sm ** 2)))
        if abs(lam - prev) < tol:
            break
    u2 = cos2_alpha * (A ** 2 - B ** 2) / B ** 2
    Ak = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    Bk = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = Bk * sin_sigma * (cos2sm + Bk / 4 * (cos_sigma * (-1 + 2 * cos2sm ** 2)
                                              - Bk / 6 * cos2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos2sm ** 2)))
    return B * Ak * (sigma - ds) / 1000.0
