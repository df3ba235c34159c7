"""Declared schemas and keys of the seven travel source tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared source schemas, in table column order.
SOURCE_SCHEMAS = {
    "aircrafts": "aircraft_name string, aircraft_iata string, aircraft_icao string, aircraft_id string",
    "airlines": "airline_id bigint, airline_name string, country string, airline_iata string, "
                "airline_icao string, alias string",
    "airports": "airport_id bigint, airport_name string, city string, latitude double, longitude double",
    "customers": "customer_id bigint, customer_first_name string, customer_family_name string, "
                 "customer_gender string, customer_birth_date date, customer_country string, "
                 "customer_phone_number bigint",
    "hotel": "hotel_id bigint, hotel_name string, hotel_address string, city string, country string, "
             "hotel_score double",
    "flight_bookings": "trip_id bigint, customer_id bigint, flight_number string, airline_id bigint, "
                       "aircraft_id string, airport_src bigint, airport_dst bigint, departure_time string, "
                       "departure_date date, flight_duration string, travel_class string, "
                       "seat_number string, price bigint",
    "hotel_bookings": "trip_id bigint, customer_id bigint, hotel_id bigint, check_in_date date, "
                      "check_out_date date, price bigint, breakfast_included boolean",
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Primary keys of the sources.
PRIMARY_KEYS = {
    "aircrafts": ("aircraft_id",),
    "airlines": ("airline_id",),
    "airports": ("airport_id",),
    "customers": ("customer_id",),
    "hotel": ("hotel_id",),
    "flight_bookings": ("trip_id", "flight_number", "seat_number"),
    "hotel_bookings": ("trip_id",),
}

# Declared NOT NULL columns (keys included).
NOT_NULL_COLUMNS = (
    ("aircrafts", "aircraft_id"),
    ("airlines", "airline_id"),
    ("airports", "airport_id"),
    ("customers", "customer_id"),
    ("hotel", "hotel_id"),
    ("flight_bookings", "trip_id"),
    ("flight_bookings", "flight_number"),
    ("flight_bookings", "seat_number"),
    ("hotel_bookings", "trip_id"),
)

# Declared references: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("flight_bookings", "aircraft_id", "aircrafts", "aircraft_id"),
    ("flight_bookings", "airline_id", "airlines", "airline_id"),
    ("flight_bookings", "airport_src", "airports", "airport_id"),
    ("flight_bookings", "airport_dst", "airports", "airport_id"),
    ("flight_bookings", "customer_id", "customers", "customer_id"),
    ("hotel_bookings", "customer_id", "customers", "customer_id"),
    ("hotel_bookings", "hotel_id", "hotel", "hotel_id"),
)

# Declared text bounds: (table, column, maximum characters).
MAX_LENGTHS = (
    ("flight_bookings", "flight_number", 32),
    ("flight_bookings", "aircraft_id", 32),
    ("flight_bookings", "flight_duration", 32),
    ("flight_bookings", "travel_class", 32),
    ("flight_bookings", "seat_number", 32),
)


def source_schema(name: str) -> StructType:
    """The declared schema of source table ``name``."""
    return StructType.fromDDL(SOURCE_SCHEMAS[name])
