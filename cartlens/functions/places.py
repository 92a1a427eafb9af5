"""Zip code padding, city name normalization and geographic distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column
from cartlens.functions.numbers import clip

ZIP_LENGTH = 5
EARTH_RADIUS_KM = 6371.0


def pad_zip(zip_code: ColumnOrName) -> Column:
    """Left-pad short zip codes with zeros without truncating longer values."""
    padded = F.lpad(zip_code, ZIP_LENGTH, "0")
    return F.when(F.length(zip_code) < ZIP_LENGTH, padded).otherwise(
        as_column(zip_code)
    )


def city_key(city: ColumnOrName) -> Column:
    """Normalize a city name to a key that ignores case, accents, Unicode form and extra spaces.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF. Apply this
    to distinct spellings rather than to raw rows.
    """
    normalize_udf = F.pandas_udf(
        lambda names: names.str.normalize("NFD").str.lower(), "string"
    )
    unaccented = F.regexp_replace(normalize_udf(city), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))


def great_circle_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""
    lat1, lng1, lat2, lng2 = map(F.radians, (from_lat, from_lng, to_lat, to_lng))
    lat_term = F.pow(F.sin((lat2 - lat1) / 2), 2)
    lng_term = F.pow(F.sin((lng2 - lng1) / 2), 2)
    haversine = lat_term + F.cos(lat1) * F.cos(lat2) * lng_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clip(haversine, 0.0, 1.0)))
