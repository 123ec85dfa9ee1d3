"""Normalisation of finding status, severity and RAG codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column

from auditlake.functions.columns import ColumnOrName, as_column, first_matching_label

UNKNOWN = "Unknown"

# Each mapping lists the accepted canonical spellings for every normalised label.
RAG_SPELLINGS = {
    "Green": ("GREEN", "G"),
    "Amber": ("AMBER", "A", "AMBER FLAG"),
    "Red": ("RED", "R"),
}
STATUS_SPELLINGS = {
    "Open": ("OPEN",),
    "In Progress": ("IN PROGRESS",),
    "Closed": ("CLOSED",),
}
SEVERITY_SPELLINGS = {
    "Low": ("LOW",),
    "Medium": ("MEDIUM",),
    "High": ("HIGH",),
    "Critical": ("CRITICAL",),
}


def normalise_code(
    code: ColumnOrName, spellings: Mapping[str, Sequence[str]]
) -> Column:
    """Map a canonical (trimmed, upper-cased) code to its label, or to Unknown if null or unrecognised."""
    code = as_column(code)
    return first_matching_label(
        {label: code.isin(*variants) for label, variants in spellings.items()}, UNKNOWN
    )


def normalise_rag(code: ColumnOrName) -> Column:
    """Map a canonical code to Green, Amber, Red or Unknown."""
    return normalise_code(code, RAG_SPELLINGS)


def normalise_status(code: ColumnOrName) -> Column:
    """Map a canonical code to Open, In Progress, Closed or Unknown."""
    return normalise_code(code, STATUS_SPELLINGS)


def normalise_severity(code: ColumnOrName) -> Column:
    """Map a canonical code to Low, Medium, High, Critical or Unknown."""
    return normalise_code(code, SEVERITY_SPELLINGS)
