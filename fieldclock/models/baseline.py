"""Baseline model that predicts the average hours for a job's equipment."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fieldclock.domain import EQUIPMENT_GROUP
from fieldclock.functions import stats
from fieldclock.sources.tables import read_output, write_table
from fieldclock.sources.workspace import materialize_lookup, materialize_summary


@dataclass(frozen=True)
class EquipmentAverages:
    """Average hours by job type and equipment, with a per-job-type fallback for unseen or missing equipment."""

    by_equipment: DataFrame
    by_type: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, equipment_hours: Column | None = None
    ) -> "EquipmentAverages":
        """Compute ``work_time`` averages. The optional ``equipment_hours`` aggregate replaces the equipment mean."""
        hours = col("work_time")
        equipment_stats = df.groupBy(*EQUIPMENT_GROUP).agg(
            (stats.mean(hours) if equipment_hours is None else equipment_hours).alias(
                "equipment_hours"
            ),
            count("*").alias("n_basis"),
            F.sum(hours).alias("total_hours"),
        )
        equipment_stats = materialize_summary(equipment_stats)
        type_hours = stats.ratio_of_sums(col("total_hours"), col("n_basis")).alias(
            "type_hours"
        )
        by_type = equipment_stats.groupBy("equipment_name").agg(type_hours)
        return cls(
            materialize_lookup(equipment_stats.drop("total_hours")),
            materialize_lookup(by_type),
        )

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Add the prediction column and ``n_basis``, the number of training jobs for that equipment."""
        return (
            df.join(self.by_equipment, list(EQUIPMENT_GROUP), "left")
            .join(self.by_type, "equipment_name", "left")
            .select(
                *df.columns,
                coalesce("equipment_hours", "type_hours").alias(column),
                coalesce("n_basis", lit(0)).alias("n_basis"),
            )
        )

    def with_type_from(
        self, other: "EquipmentAverages", job_type: str
    ) -> "EquipmentAverages":
        """Return a copy with the averages for ``job_type`` replaced by those from ``other``."""
        is_replaced = col("equipment_name") == job_type
        return EquipmentAverages(
            self.by_equipment.filter(~is_replaced).unionByName(
                other.by_equipment.filter(is_replaced)
            ),
            self.by_type.filter(~is_replaced).unionByName(
                other.by_type.filter(is_replaced)
            ),
        )

    def save(self, path: str) -> None:
        write_table(self.by_equipment, path, "by_equipment")
        write_table(self.by_type, path, "by_type")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EquipmentAverages":
        return cls(
            *(
                materialize_lookup(read_output(spark, path, name))
                for name in ("by_equipment", "by_type")
            )
        )
