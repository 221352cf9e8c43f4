import pytest

from faultsieve.layout import SensorLayout


def test_stations_are_ordered_by_length_and_then_name():
    layout = SensorLayout.from_header(
        ["Id", "L0_S10_F1", "L0_S2_F2", "L0_S1_F3", "L1_S24_F4", "L0_S2_F5", "Response"]
    )
    assert layout.station_names == ["l0_s1", "l0_s2", "l0_s10", "l1_s24"]
    assert layout.stations[1].columns == ("l0_s2_f2", "l0_s2_f5")
    assert [station.line for station in layout.stations] == ["l0", "l0", "l0", "l1"]


@pytest.mark.parametrize(
    "name",
    ["l0_s1", "l0_s1_x3", "l0_s1_f", "l0_s1_f1\n", "l0_s1_f1) or (1", "l0_s1_f٣"],
)
def test_rejects_invalid_sensor_column_name(name):
    with pytest.raises(ValueError, match="not sensor column names"):
        SensorLayout.from_header(["id", name])


def test_rejects_duplicate_or_missing_sensor_columns():
    with pytest.raises(ValueError, match="repeated"):
        SensorLayout.from_header(["l0_s0_f0", "L0_S0_F0"])
    with pytest.raises(ValueError, match="no sensor columns"):
        SensorLayout.from_header(["id", "response"])


def test_layout_mismatch_error_reports_difference():
    layout = SensorLayout(("l0_s0_f0", "l0_s0_f1"))
    layout.require_same(SensorLayout.from_header(["Id", "L0_S0_F0", "L0_S0_F1"]))
    with pytest.raises(ValueError, match="order"):
        layout.require_same(SensorLayout(("l0_s0_f1", "l0_s0_f0")))
    with pytest.raises(
        ValueError, match="missing .'l0_s0_f1'., unexpected .'l0_s0_f2'"
    ):
        layout.require_same(SensorLayout(("l0_s0_f0", "l0_s0_f2")))
