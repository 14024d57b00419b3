"""Presenting results: report headings and orderings on request.

Jobs return unordered results, since no computation needs an order and a
global sort costs a range shuffle. These helpers order or relabel a result
only when a reader asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geovisits.schemas import PING_COLUMNS

# Headings of the nearest-place report in the catalogue's own language:
# person id, place id, place name, place description, latitude, longitude,
# region id, date.
REPORT_LABELS = {
    "person_id": "Идентификатор персоны",
    "place_id": "Идентификатор места",
    "name": "Название места",
    "description": "Описание места",
    "lat": "Широта",
    "lon": "Долгота",
    "region_id": "Идентификатор области",
    "month_start": "Дата",
}


def label_report(report: DataFrame) -> DataFrame:
    """The nearest-place report with its columns under the catalogue-language headings."""
    return report.withColumnsRenamed(REPORT_LABELS)


def order_by_position(matches: DataFrame) -> DataFrame:
    """Position matches sorted by the position's columns, then distance."""
    extra = [c for c in ("distance", "rank", "place_id") if c in matches.columns]
    return matches.orderBy(*PING_COLUMNS, *extra)


def order_recommendations(suggestions: DataFrame) -> DataFrame:
    """Suggestions sorted by person, then ascending score, then place."""
    return suggestions.orderBy(F.col("person_id"), F.col("score"), F.col("place_id"))
