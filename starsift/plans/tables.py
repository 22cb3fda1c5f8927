"""The behaviour that all plans share."""

from __future__ import annotations

import functools
import hashlib
import operator
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame

from starsift.session import run_concurrently
from starsift.settings import Settings
from starsift.sources.inputs import Inputs
from starsift.sources.scratch import materialize, scratch_table
from starsift.sources.store import Layout, TableStore


def fingerprint_sources(*sources: object) -> str:
    """A short name for what tables are built on: versions of other tables, file listings, rules and settings."""
    return hashlib.sha256(repr(sources).encode()).hexdigest()


def table(derive: Callable[[Any], DataFrame]) -> functools.cached_property[DataFrame]:
    """Declare a table of a plan: read from its store if it has one, else derived; either way only once."""

    @functools.wraps(derive)
    def stored_or_derived(plan: Tables) -> DataFrame:
        return (
            plan.read_stored(derive.__name__)
            if derive.__name__ in plan.stored
            else derive(plan)
        )

    return functools.cached_property(stored_or_derived)


class Tables:
    """Named tables that are derived on demand from the inputs and from each other.

    Whatever is derived after a table was saved or loaded starts from the stored rows, which is how a job
    continues from the work of an earlier one.
    """

    layouts: ClassVar[Mapping[str, Layout]] = {}
    subsets: ClassVar[Mapping[str, str]] = {}
    # Of these subsets, the first that is saved holds the rows of all that are saved with it.
    wholes: ClassVar[Sequence[str]] = ()

    def __init__(self, inputs: Inputs, settings: Settings = Settings()) -> None:
        self.inputs = inputs
        self.spark = inputs.spark
        self.settings = settings
        self.stored: dict[str, TableStore] = {}
        self._checkpointed: set[str] = set()

    def read_stored(self, name: str) -> DataFrame:
        """A table that was saved or loaded."""
        return self.stored[name].read(name)

    def prepare(self, *names: str) -> None:
        """Work out independent attributes side by side, so that small steps do not wait for large ones."""
        run_concurrently(
            self.spark, lambda name: operator.attrgetter(name)(self), names
        )

    def reused(self, name: str, by_column: bool = False) -> DataFrame:
        """A table that is about to be read several times: checkpointed, unless it is stored already.

        A wide table is better kept ``by_column``, in Parquet, from which each reader takes only what it needs.
        """
        if name not in self.stored and name not in self._checkpointed:
            keep = scratch_table if by_column else materialize
            setattr(self, name, keep(getattr(self, name)))
            self._checkpointed.add(name)
        return getattr(self, name)

    def if_reused(self, name: str) -> DataFrame | None:
        """A table that only pays if it has several readers, provided that it was made ``reused``."""
        return getattr(self, name) if name in self._checkpointed else None

    def load(self, store: TableStore, *names: str) -> None:
        """Take the named tables from ``store``, when they are needed, instead of deriving them."""
        for name in names:
            if self.stored.get(name) != store:
                self.stored[name] = store
                vars(self).pop(name, None)

    def save(self, store: TableStore, *names: str, **facts: str) -> None:
        """Replace the named tables in ``store``, side by side, and go on with the stored rows."""
        for name in names:
            if self.stored.get(name) == store:
                raise ValueError(
                    f"This plan reads {name} from {store.root}; rebuild it with a new plan"
                )
        frames = {name: getattr(self, name) for name in names}
        whole = next((name for name in self.wholes if name in names), None)
        store.write_all(
            frames,
            {name: self.layout(name) for name in names},
            self.subsets,
            whole,
            **facts,
        )
        self.load(store, *names)

    def layout(self, name: str) -> Layout:
        """How a table is arranged when it is saved."""
        return self.layouts.get(name, Layout())

    def stored_versions(self) -> list[str | None]:
        """The versions of the tables that the plan reads instead of deriving them."""
        versions = [self.stored[name].version(name) for name in sorted(self.stored)]
        return [version and version.id for version in versions]

    def resume(
        self,
        store: TableStore,
        *names: str,
        built_on: str,
        overwrite: bool = False,
        shared: Sequence[str] = (),
        **facts: str,
    ) -> str:
        """Load tables that an earlier run finished together, or else save them with ``facts``. Returns their version.

        ``built_on`` names all that they derive from; tables built on anything else are stale. ``shared`` are the
        tables that several of them read.
        """
        found = [store.facts(name) for name in names]
        if (
            not overwrite
            and found[0].get("built_on") == built_on
            and all(each == found[0] for each in found)
        ):
            self.load(store, *names)
            return found[0]["version"]
        for name in shared:
            self.reused(name)
        version = uuid.uuid4().hex
        self.save(store, *names, version=version, built_on=built_on, **facts)
        return version

    def deliver(self, output_dir: str | None, name: str, *companions: str) -> DataFrame:
        """Store a table and the reports that go with it, and return the stored table."""
        store = TableStore.at(self.spark, output_dir)
        self.save(store, name)
        self.save(store, *companions)
        return getattr(self, name)
