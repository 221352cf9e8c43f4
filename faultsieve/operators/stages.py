"""Base classes for this library's ``pyspark.ml`` stages, with keyword params and DataFrame-backed fitted state."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, ClassVar

from pyspark.ml import Model, Pipeline
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame


def make_param(name: str, doc: str, type_converter: Callable[[Any], Any]) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose params are set by keyword, read as ``stage[name]``, and saved and loaded with the stage."""

    DEFAULTS: ClassVar[dict[str, Any]] = {}

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        if unknown := sorted(settings.keys() - self.DEFAULTS.keys()):
            raise ValueError(
                f"{type(self).__name__} has the settings {sorted(self.DEFAULTS)}, not {unknown}"
            )
        self._setDefault(**self.DEFAULTS)._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    @property
    def settings(self) -> dict[str, Any]:
        return {name: self[name] for name in self.DEFAULTS}


class FittedStage(Stage, Model):
    """A model whose fitted state is the ``table`` DataFrame, saved as Parquet so it can be arbitrarily large."""

    def __init__(self, table: DataFrame | None = None, **settings: Any) -> None:
        super().__init__(**settings)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


def with_stage_params(pipeline: Pipeline, overrides: Mapping[str, Any]) -> Pipeline:
    """Return a copy of the pipeline with each override applied to every stage that has a param of that name."""
    params = [param for stage in pipeline.getStages() for param in stage.params]
    param_names = {param.name for param in params}
    if unknown := sorted(overrides.keys() - param_names):
        raise ValueError(
            f"the pipeline has the settings {sorted(param_names)}, not {unknown}"
        )
    return pipeline.copy(
        {param: overrides[param.name] for param in params if param.name in overrides}
    )


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.table.write.parquet(f"{path}/table")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage
