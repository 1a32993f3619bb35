"""Column definitions for the event staging tables."""


def event_columns(artist_column: str, fractional_type: str) -> dict[str, str]:
    """Return the 18 log fields and their types in JSONPaths order.

    The staging schemas differ only in the artist column name and the fractional number type.
    """
    return {
        artist_column: "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": fractional_type,
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": fractional_type,
        "sessionid": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    }
