"""File-based model registry. Each training run gets its own bundle folder, activated by a manifest written last."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.bundles import validate_bundles
from riskloom.operators.frames import with_columns, create_local_dataframe
from riskloom.schemas import to_ddl
from riskloom.sources.files import DocumentLog, Folder

log = logging.getLogger(__name__)

SERVED_DOCUMENTS = ("model", "reference", "contract")

Document = Mapping[str, Any]


class BundleError(ValueError):
    """Raised when a bundle is missing, inconsistent or corrupt."""


def _checksum(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


class Registry:
    """Append-only store of ``<root>/bundles/<bundle id>/*.json`` and the numbered manifests in ``<root>/manifests``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._bundles = Folder(spark, f"{root}/bundles")
        self._manifests = DocumentLog(spark, f"{root}/manifests")

    def publish(
        self,
        *,
        model: Document,
        reference: Document,
        contract: Document,
        metrics: Document,
        origin: str | None = None,
    ) -> str:
        """Store a bundle and return its ID. Raises if the model and reference come from different training runs.

        The bundle is activated only if it passes serving validation. Otherwise the validation errors are logged.
        """
        version = model["config_version"]
        trained_at = model["trained_at_utc"]
        if (reference["model_version"], reference["trained_at_utc"]) != (
            version,
            trained_at,
        ):
            raise BundleError(
                "The model and the population reference come from different trainings."
            )

        documents = {
            "model": model,
            "reference": reference,
            "contract": contract,
            "metrics": metrics,
        }
        json_by_name = {
            name: json.dumps(document, ensure_ascii=False, allow_nan=False)
            for name, document in documents.items()
        }
        bundle_id = f"model-{version}-{datetime.fromisoformat(trained_at).astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"
        manifest = {
            "bundle_id": bundle_id,
            "model_version": version,
            "trained_at_utc": trained_at,
            "origin": origin,
        }
        manifest |= {
            f"{name}_sha256": _checksum(text) for name, text in json_by_name.items()
        }
        manifest["defects"] = self._defects(manifest, json_by_name)
        for name, text in {**json_by_name, "manifest": json.dumps(manifest)}.items():
            self._bundles.create_text(f"{bundle_id}/{name}.json", text)
        if manifest["defects"]:
            log.error(
                "Bundle %s cannot be served and stays inactive: %s",
                bundle_id,
                ", ".join(manifest["defects"]),
            )
        else:
            self.activate(bundle_id)
        return bundle_id

    def _defects(
        self, manifest: Document, json_by_name: Mapping[str, str]
    ) -> list[str]:
        fields = {
            **manifest,
            **{f"{name}_json": json_by_name[name] for name in SERVED_DOCUMENTS},
        }
        publication = create_local_dataframe(
            self.spark, [fields.values()], to_ddl(dict.fromkeys(fields, "string"))
        )
        return (
            validate_bundles(
                with_columns(publication, publication_id="0L", published_at="now()")
            )
            .first()
            .defects
        )

    def _manifest_of(self, bundle_id: str) -> Document:
        if not self._bundles.exists(f"{bundle_id}/manifest.json"):
            raise BundleError(
                f"There is no complete bundle {bundle_id} in {self._bundles.path}."
            )
        return json.loads(self._bundles.read_text(f"{bundle_id}/manifest.json"))

    def activate(self, bundle_id: str) -> None:
        """Activate a complete, valid bundle. Pass an earlier bundle's ID to roll back."""
        manifest = self._manifest_of(bundle_id)
        if manifest.get("defects"):
            raise BundleError(
                f"Bundle {bundle_id} cannot be served: {', '.join(manifest['defects'])}"
            )
        self._manifests.add({**manifest, "published_at": datetime.now(UTC).isoformat()})
        log.info("Bundle %s is active", bundle_id)

    def active_manifest(self) -> Document | None:
        return self._manifests.newest()

    def read_active(self, name: str) -> Document:
        """Read a document from the active bundle and verify it against the manifest's checksum."""
        manifest = self.active_manifest()
        if manifest is None:
            raise BundleError(f"No bundle has been published in {self._bundles.path}.")
        return self._verified(manifest, name)

    def read(self, bundle_id: str, name: str) -> Document:
        """Read a document from the given bundle and verify its checksum."""
        return self._verified(self._manifest_of(bundle_id), name)

    def _verified(self, manifest: Document, name: str) -> Document:
        text = self._bundles.read_text(f"{manifest['bundle_id']}/{name}.json")
        if _checksum(text) != manifest[f"{name}_sha256"]:
            raise BundleError(
                f"The {name} of bundle {manifest['bundle_id']} does not match its checksum."
            )
        return json.loads(text)

    def publications(self) -> DataFrame:
        """Return every manifest joined to its documents as currently stored, in the schema the serving jobs expect."""
        columns = [
            "bundle_id",
            "model_version",
            "trained_at_utc",
            *(f"{name}_sha256" for name in SERVED_DOCUMENTS),
        ]
        schema = to_ddl(
            {"published_at": "timestamp", **dict.fromkeys(columns, "string")}
        )
        if self.active_manifest() is None:
            documents_ddl = to_ddl(
                {f"{name}_json": "string" for name in SERVED_DOCUMENTS}
            )
            return create_local_dataframe(
                self.spark, [], f"publication_id bigint, {schema}, {documents_ddl}"
            )
        manifests = self.spark.read.schema(schema).json(self._manifests.folder.path)
        df = manifests.selectExpr(
            "bigint(substring_index(_metadata.file_name, '.', 1)) AS publication_id",
            "*",
        )
        bundle_id_sql = (
            "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
        )
        for name in SERVED_DOCUMENTS:
            documents = self.spark.read.text(
                self._bundles.path,
                wholetext=True,
                recursiveFileLookup=True,
                pathGlobFilter=f"{name}.json",
            )
            df = df.join(
                documents.selectExpr(
                    f"{bundle_id_sql} AS bundle_id", f"value AS {name}_json"
                ),
                "bundle_id",
                "left",
            )
        return df
