"""Field layouts for the raw inputs and the jobs' text outputs."""

from faretally.sources.delimited import Field, Layout

COMMA = ","
TAB = "\t"

# Raw inputs. Day keys are plain strings and are compared byte for byte.
DRAWS = Layout([Field("numbers", 1)])
TRIPS = Layout(
    [
        Field("day_key", 1),
        Field("distance", 6, "double"),
        Field("earnings", 7, "double"),
    ]
)
FUEL = Layout([Field("day_key", 0), Field("price", 4, "double")])

# Each fuel line contains prices for four areas; the last is the local price.
AREA_PRICE_FIELDS = [
    Field(f"price_{area}", area, "double", optional=True) for area in (1, 2, 3, 4)
]
FUEL_AREAS = Layout([Field("day_key", 0), *AREA_PRICE_FIELDS])

# Saved results. Counts can be read with the token as a raw string or parsed as a number.
SAVED_TOKEN_COUNTS = Layout([Field("token", 0), Field("freq", 1, "bigint")], TAB)
SAVED_NUMBER_COUNTS = Layout(
    [Field("number", 0, "int"), Field("freq", 1, "bigint")], TAB
)
SAVED_RANKING = Layout([Field("freq", 0, "bigint"), Field("number", 1, "int")], TAB)
SAVED_TOTALS = Layout(
    [
        Field("day_key", 0),
        Field("distance", 1, "double"),
        Field("earnings", 2, "double"),
    ]
)
SAVED_NET = Layout([Field("day_key", 0), Field("net_earnings", 1, "double")])
