"""Per-run outbox of messages, consumed by the process that sends them to the CRM."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from enrollsync.files import Journal, Location
from enrollsync.model import Run
from enrollsync.operators.attempts import IS_CREATE, PublishTime
from enrollsync.operators.keyed import union_all
from enrollsync.operators.links import LINK_KINDS, get_crm_object_mapping
from enrollsync.operators.messages import (
    MESSAGE_COLUMNS,
    ROUTE_COLUMNS,
    TEMPLATE_OBJECTS,
)
from enrollsync.sinks.tables import OutputFolder, Table, Tag
from enrollsync.sources.schemas import string_fields_ddl

# Listed in send order: a record may depend on a new option, and a link depends on both of its records.
SECTIONS = ("options", "contacts", "courses", "instances", "links")

# Additional sections that resend create messages.
FOLLOW_UP = "follow_up"
RESENDS = "resends"

ADOPTED = "adopted"

# Publications of these kinds are additive. Any other section is a full snapshot of its job's latest write.
_FINAL_KINDS = ("run", FOLLOW_UP, RESENDS, ADOPTED)

# A message specifies its CRM objects only if they cannot be inferred from its route.
_PUBLISHED_COLUMNS = [*MESSAGE_COLUMNS, "from_object", "to_object"]


class PublishedPart(NamedTuple):
    """An immutable snapshot of a published section. ``kind`` is 'run' for the sync's own sections."""

    number: int
    section: str
    kind: str
    folders: list[str]
    crm_objects: dict[str, Any]
    moment: PublishTime
    tag: Tag


class Outbox:
    """A run's messages, stored at ``<folder>/run=<start>/<section>`` and partitioned by object and action.

    Rewriting a section replaces its messages, and senders consume only published data. A full sync publishes its
    five sections by sealing the outbox with a ``_manifest.json``, which lists their Parquet directories in send
    order and their target CRM objects. Each additional section gets a numbered manifest in ``_manifests``.
    """

    def __init__(self, spark: SparkSession, folder: str | None, run: Run) -> None:
        self.run = run
        self._spark = spark
        self._output = OutputFolder(
            spark, f"{OutputFolder(spark, folder).folder}/run={run.name}"
        )
        self._manifest = Location(spark, f"{self._output.folder}/_manifest.json")
        self._further = Journal(spark, f"{self._output.folder}/_manifests")

    def section(self, name: str, partition_by: Sequence[str] = ROUTE_COLUMNS) -> Table:
        folder = f"{SECTIONS.index(name) + 1}_{name}" if name in SECTIONS else name
        return self._output.table(folder, partition_by)

    def write(self, section: str, messages: DataFrame) -> DataFrame:
        """Overwrite a section's messages and return them as read back from storage."""
        return self.section(section).replace(messages)

    def read(self) -> DataFrame:
        """Return all messages of a full sync."""
        return union_all(
            self.section(name).read().select(MESSAGE_COLUMNS) for name in SECTIONS
        )

    def creates(self) -> DataFrame:
        """Return the published messages that create a CRM record, excluding follow-ups and resends."""
        parts = [
            part for part in self.published() if part.kind not in (FOLLOW_UP, RESENDS)
        ]
        return (
            self.messages(parts)
            .filter(f"{IS_CREATE} AND record_key IS NOT NULL")
            .select(MESSAGE_COLUMNS)
        )

    def is_sealed(self) -> bool:
        return self._manifest.exists()

    def seal(self, publish_time: PublishTime) -> None:
        if not self.is_sealed():
            self._manifest.publish_json(
                [
                    self._describe(name, "run", self.section(name), publish_time)
                    for name in SECTIONS
                ]
            )

    def publish(self, section: str, kind: str, publish_time: PublishTime) -> None:
        """Publish the current contents of an additional section to the sender."""
        self._add(self._describe(section, kind, self.section(section), publish_time))

    def publish_new(self, section: str, kind: str, publish_time: PublishTime) -> None:
        """Like :meth:`publish`, but skip messages already published by earlier writes of the section."""
        previous_parts = [part for part in self.published() if part.section == section]
        if not previous_parts:
            return self.publish(section, kind, publish_time)
        current_messages = self._load(self._relative_folders(self.section(section)))
        new_messages = current_messages.subtract(
            self.messages(previous_parts).select(_PUBLISHED_COLUMNS)
        )
        if not new_messages.isEmpty():
            table = self.section(f"{section}.added")
            table.replace(new_messages)
            self._add(self._describe(section, kind, table, publish_time))

    def published(self) -> list[PublishedPart]:
        """Return the run's own sections, if sealed, followed by the additional sections in publication order."""
        run_entries = self._manifest.read_json() if self.is_sealed() else []
        additional_entries = reversed(list(self._further.backwards()))
        return [
            PublishedPart(
                number,
                entry["section"],
                entry.get("kind", "run"),
                entry["folders"],
                entry["crm_objects"],
                PublishTime(**entry.get("moment", {"sent_us": self.run.start_us})),
                entry.get("tag"),
            )
            for number, entry in [
                *enumerate(run_entries, 1),
                *enumerate(additional_entries, len(SECTIONS) + 1),
            ]
        ]

    def messages(self, parts: Sequence[PublishedPart]) -> DataFrame:
        """Return the messages of one or more published parts, with the part number in the ``part`` column."""
        return union_all(
            self._load(part.folders).withColumn("part", lit(part.number))
            for part in parts
        )

    def rewritten(self, part: PublishedPart) -> DataFrame | None:
        """Return the current messages of the part's section if it was overwritten after its first publication."""
        first_part = next(
            other for other in self.published() if other.section == part.section
        )
        current_folders = self._relative_folders(self.section(part.section))
        if part.kind in _FINAL_KINDS or current_folders == first_part.folders:
            return None
        return self.messages([part._replace(folders=current_folders)])

    def _load(self, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(string_fields_ddl(_PUBLISHED_COLUMNS))
        return union_all(
            reader.parquet(f"{self._output.folder}/{name}").select(_PUBLISHED_COLUMNS)
            for name in folders
        )

    def _add(self, entry: dict[str, Any]) -> None:
        self._further.add(self._further.newest()[0], entry)

    def _relative_folders(self, table: Table) -> list[str]:
        return [
            folder.removeprefix(f"{self._output.folder}/") for folder in table.folders()
        ]

    def _describe(
        self, section: str, kind: str, table: Table, publish_time: PublishTime
    ) -> dict[str, Any]:
        return {
            "section": section,
            "kind": kind,
            "folders": self._relative_folders(table),
            "crm_objects": self._crm_objects(section),
            "moment": publish_time._asdict(),
            "tag": table.tag(),
        }

    def _crm_objects(self, section: str) -> dict[str, Any]:
        """Return a section's CRM object mapping. Additional sections inherit the mapping published for the run."""
        object_mapping = get_crm_object_mapping(self.run.crm)
        if section not in SECTIONS:
            return object_mapping | {
                name: target
                for part in self.published()
                for name, target in part.crm_objects.items()
            }
        names = {
            "options": TEMPLATE_OBJECTS,
            "links": [kind.action for kind in LINK_KINDS],
        }.get(section, [section])
        return {name: object_mapping[name] for name in names}
