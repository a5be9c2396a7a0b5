"""Reading extract tables whose files differ from the declared schema. All rows are made up for the tests."""

from __future__ import annotations

import decimal

import pytest

from cdmforge.operators.terminology import dx_snomed_crosswalk
from cdmforge.sources.extract import Extract, ExtractSchemaError

ENTRY = "struct<mapping_id: bigint, entity_ini: string, entity_item: decimal(12,2), snomed_code: string, snomed_name: string>"
SWAPPED = "struct<snomed_code: string, extra: int, Entity_Ini: string, snomed_name: string, mapping_id: int, entity_item: decimal(6,2)>"


def written(spark, path, maps, entry):
    rows = [(1, "Gout", ["M10"], ["274"], maps), (2, "Cough", ["R05"], [], [None])]
    schema = f"dx_id long, dx_name string, icd10_codes array<string>, icd9_codes array<string>, snomed_maps array<{entry}>"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/diagnosis.parquet")
    return Extract(spark, str(path))["diagnosis"]


def test_struct_fields_go_by_name(spark, tmp_path):
    item = decimal.Decimal("0.10")
    declared = written(spark, tmp_path / "a", [(9, "EDG", item, "SNOMED#90560007", "Gout")], ENTRY)
    swapped = written(spark, tmp_path / "b", [("SNOMED#90560007", 0, "EDG", "Gout", 9, item)], SWAPPED)
    assert swapped.schema == declared.schema
    assert swapped.collect() == declared.collect()
    assert len(dx_snomed_crosswalk(swapped).collect()) == 1


def test_a_struct_without_a_declared_field_is_refused(spark, tmp_path):
    with pytest.raises(ExtractSchemaError, match="snomed_maps"):
        written(spark, tmp_path, [(9,)], "struct<mapping_id: bigint>")
