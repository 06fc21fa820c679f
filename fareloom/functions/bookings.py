"""Parse purchase ids (`payment&PNR&surname`) and routes (`FROM-TO`).

Missing fields default to '' and extra fields are ignored.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, split_part, when

from fareloom.functions.arrays import array_has

ROUND_TRIP = "RT"
ONE_WAY = "OW"


class PurchaseKey(NamedTuple):
    payment_id: Column
    pnr: Column
    last_name: Column


class Route(NamedTuple):
    departure: Column
    arrival: Column


def split_purchase_key(purchase_id: Column | str) -> PurchaseKey:
    """Split a purchase id into payment id, PNR (booking code) and last name."""
    return PurchaseKey(*_pieces(purchase_id, "&", 3))


def split_route(route: Column | str) -> Route:
    """Split a route into its departure and arrival airports."""
    return Route(*_pieces(route, "-", 2))


def reverse_route(route: Column | str) -> Column:
    """Build the return route, `TO-FROM`."""
    departure, arrival = split_route(route)
    return concat(arrival, lit("-"), departure)


def trip_type(route: Column, product_ids: Column | str) -> Column:
    """Return 'RT' if the visit's product ids include the return route, 'OW' if not, or '' for an empty route."""
    has_return_route = array_has(product_ids, reverse_route(route))
    return when(route == "", "").when(has_return_route, ROUND_TRIP).otherwise(ONE_WAY)


def _pieces(text: Column | str, separator: str, num_parts: int) -> list[Column]:
    return [
        split_part(text, lit(separator), lit(position))
        for position in range(1, num_parts + 1)
    ]
