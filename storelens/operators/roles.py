"""Binding analysis roles to columns by keyword match on column names.

A keyword matches the first column, in table order, whose lower-cased name
contains it; keywords are tried in priority order and the first with a match
wins. An explicit override always wins. No match leaves the role unbound.
"""

from __future__ import annotations

# Keywords per role, in priority order, for sales exploration.
SALES_ROLES = {
    "date": ["date", "order date", "invoice"],
    "sales": ["sales", "revenue", "amount", "total", "price"],
    "product": ["product", "item"],
    "category": ["category", "segment"],
    "gender": ["gender", "sex"],
    "age": ["age"],
}

# Keywords per role, in priority order, for customer segmentation.
SEGMENTATION_ROLES = {
    "customer": ["customerid", "customer id", "customer", "client"],
    "date": ["invoice date", "date"],
    "quantity": ["quantity", "qty"],
    "price": ["unitprice", "unit price", "price", "amount"],
    "total": ["total", "sales", "revenue", "amount"],
}


def find_column(columns: list[str], keywords: list[str]) -> str | None:
    for keyword in keywords:
        for name in columns:
            if keyword in name.lower():
                return name
    return None


def bind_roles(columns: list[str], roles: dict[str, list[str]],
               overrides: dict[str, str | None] | None = None) -> dict[str, str | None]:
    """Map each role to a column name (or None)."""
    overrides = overrides or {}
    bound = {}
    for role, keywords in roles.items():
        if role in overrides:
            bound[role] = overrides[role]
        else:
            bound[role] = find_column(columns, keywords)
    return bound
