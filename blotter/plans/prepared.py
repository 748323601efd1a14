"""The event tables of one data folder, prepared once for several jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.prepare import (arrest_events, geocoded_arrests_from, prepare_arrests_from, prepare_bookings_from,
                                   prepare_citations_from, prepare_force_from, prepare_stops_from, site_point,
                                   stop_records)
from blotter.session import settled
from blotter.sources.tables import Sources


class Prepared(Sources):
    """Raw tables of a folder and the event tables prepared from them.

    Every job of ``blotter.plans`` takes such an object in place of the folder.
    With ``shared`` a table that several jobs read whole is written to the shared
    scratch folder when a job first needs it, and later jobs read it there. Every
    other table stays a lazy plan, whose unused columns are never computed.
    """

    def __init__(self, spark: SparkSession, root: str, shared: bool = False):
        super().__init__(spark, root)
        self.shared = shared
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str | Prepared) -> Prepared:
        """``root`` itself if it is one, else the tables of that folder."""
        return root if isinstance(root, cls) else cls(spark, root)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._tables:
            df = build()
            self._tables[name] = settled(df, name) if self.shared else df
        return self._tables[name]

    @property
    def stops(self) -> DataFrame:
        return prepare_stops_from(self.dispatch_calls)

    @property
    def stop_records(self) -> DataFrame:
        """The same with exact repeats, for jobs whose result doesn't depend on them."""
        return stop_records(self.dispatch_calls)

    @property
    def arrests(self) -> DataFrame:
        """Arrest charges of the study period."""
        return prepare_arrests_from(self.arrest_charges, self.code_list("arrest_offense"))

    @property
    def geocoded_arrests(self) -> DataFrame:
        """The same with point, tract, city flag and site flags."""
        return geocoded_arrests_from(
            self.arrests, self.address_geocodes, self.area_labels, site_point(self.address_geocodes))

    @property
    def arrest_events(self) -> DataFrame:
        """Distinct arrests of all years: ``arrest_id, ts, location``."""
        return self.once("arrest-events", lambda: arrest_events(self.arrest_charges, self.code_list("arrest_offense")))

    @property
    def citations(self) -> DataFrame:
        return self.once("citations", lambda: prepare_citations_from(
            self.traffic_citations, self.code_list("citation")))

    @property
    def force(self) -> DataFrame:
        return self.once("force", lambda: prepare_force_from(
            self.force_incidents, self.code_list("force_type"), self.code_list("service")))

    @property
    def bookings(self) -> DataFrame:
        return self.once("bookings", lambda: prepare_bookings_from(self.jail_bookings, self.code_list("jail_charge")))
