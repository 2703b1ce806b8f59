"""Report parameters: visit filters, user filters and the target page flow."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_category_ids
from shoptrail.functions.logic import all_of, any_of
from shoptrail.sources.schemas import REQUESTS, SchemaError

_PLAIN_INTEGER = re.compile(r"0|-?[1-9][0-9]{0,18}")
_PAGE_ID_RANGE = range(-(2**63), 2**63)


@dataclass(frozen=True)
class PageFlow:
    """The ordered page ids of a funnel. ``None`` represents an unknown page."""

    order: tuple[int | None, ...] = ()

    @classmethod
    def parse(cls, text: str | None) -> "PageFlow":
        """Parse comma-separated page ids. Items not in canonical bigint form become ``None``."""
        return cls(tuple(_parse_page_id(item) for item in _split_comma_list(text)))

    @property
    def pages(self) -> list[int]:
        return sorted({page for page in self.order if page is not None})

    @property
    def steps(self) -> list[tuple[int, int]]:
        """The distinct pairs of consecutive pages."""
        return sorted({step for step in pairwise(self.order) if None not in step})

    def has_page(self) -> Column:
        """Check whether a row's ``page_id`` is in the flow."""
        return F.col("page_id").isin(self.pages)

    def has_step(self) -> Column:
        """Check whether a row's ``from_page`` and ``to_page`` match a step in the flow."""
        return any_of(
            (F.col("from_page") == a) & (F.col("to_page") == b) for a, b in self.steps
        )


@dataclass(frozen=True)
class Condition:
    """Report filters. Bounds are inclusive, and dates are compared as strings.

    An empty date, an age of 0 or less, or an empty list disables that filter. Null values fail
    every active filter.
    """

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    genders: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    flow: PageFlow = PageFlow()

    @classmethod
    def from_request(cls, request: Mapping) -> "Condition":
        """Parse a saved request: a mapping with any subset of the ``report_conditions`` columns."""
        if unknown_fields := request.keys() - REQUESTS.columns.keys():
            raise SchemaError(
                f"A request has no field {', '.join(sorted(unknown_fields))}"
            )
        return cls(
            start_date=request.get("start_date"),
            end_date=request.get("end_date"),
            start_age=int(request.get("start_age") or 0),
            end_age=int(request.get("end_age") or 0),
            professionals=_split_comma_list(request.get("professionals")),
            genders=_split_comma_list(request.get("gender")),
            cities=_split_comma_list(request.get("city")),
            keywords=_split_comma_list(request.get("keywords")),
            categories=_split_comma_list(request.get("category_ids")),
            flow=PageFlow.parse(request.get("target_page_flow")),
        )

    def bounds_only(self) -> "Condition":
        """Return a copy with the list filters cleared, keeping the dates, ages and page flow."""
        return replace(
            self, professionals=(), genders=(), cities=(), keywords=(), categories=()
        )

    def visit_filter(self) -> Column:
        """Build the filter predicate for the visit log."""
        filters = []
        if self.start_date:
            filters.append(F.col("date") >= self.start_date)
        if self.end_date:
            filters.append(F.col("date") <= self.end_date)
        if self.cities:
            filters.append(F.col("city_id").cast("string").isin(*self.cities))
        if self.keywords:
            filters.append(
                any_of(F.col("search_keyword").contains(word) for word in self.keywords)
            )
        if self.categories:
            filters.append(
                F.arrays_overlap(action_category_ids(), F.lit(list(self.categories)))
            )
        return all_of(filters)

    def user_filter(self) -> Column:
        """Build the filter predicate for the users table."""
        filters = []
        if (self.start_age or 0) > 0:
            filters.append(F.col("age") >= self.start_age)
        if (self.end_age or 0) > 0:
            filters.append(F.col("age") <= self.end_age)
        if self.professionals:
            filters.append(F.col("professional").isin(*self.professionals))
        if self.genders:
            filters.append(F.col("gender").isin(*self.genders))
        return all_of(filters)


# Default report parameters: the second half of July, ages 20 to 50, and the purchase funnel.
PURCHASE_FLOW = PageFlow((1, 2, 3, 4, 5, 6, 7))
DEFAULT_CONDITION = Condition("2019-07-15", "2019-07-29", 20, 50, flow=PURCHASE_FLOW)


def _split_comma_list(text: str | None) -> tuple[str, ...]:
    return tuple(item for item in (text or "").split(",") if item)


def _parse_page_id(item: str) -> int | None:
    return (
        int(item)
        if _PLAIN_INTEGER.fullmatch(item) and int(item) in _PAGE_ID_RANGE
        else None
    )
