"""Masking of personal data before it is written, as SQL expressions over a text column."""

PASSWORD_MASK = "******"


def mask_name_sql(col: str) -> str:
    """First character (code point) followed by ``xx``; NULL for a missing or empty name."""
    return f"CASE WHEN length({col}) > 0 THEN concat(substring({col}, 1, 1), 'xx') END"


def mask_password_sql(_: str = "") -> str:
    """Passwords are never kept: always six asterisks."""
    return f"'{PASSWORD_MASK}'"


def mask_phone_sql(col: str) -> str:
    """Characters 1-3, five asterisks, characters 8-11; NULL when shorter than 11 characters."""
    return f"CASE WHEN length({col}) >= 11 THEN concat(substring({col}, 1, 3), '*****', substring({col}, 8, 4)) END"
