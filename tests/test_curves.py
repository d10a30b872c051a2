import pytest

from gridflex.operators.curves import line_fits, segment_curves, unit_envelopes

COLS = ("site_id bigint, unit string, segment string, node int, p double, e double, q double, f double, "
        "ramp_up double, ramp_down double, cv double, bypass double, temperature double, p_mc double, "
        "q_mc double, f_mc double, anc_cost double")


def chp_points(spark):
    rows = [
        (1, "chp", "low", 1, 4.0, 0.0, 10.0, 16.0, 0.125, 0.125, 5.0, 0.5, 90.0, 10.0, 5.0, 200.0, 40.0),
        (1, "chp", "low", 2, 9.0, 0.0, 20.0, 33.0, 0.125, 0.125, 5.0, 0.5, 90.0, 10.0, 5.0, 200.0, None),
        (1, "chp", "high", 2, 9.0, 0.0, 20.0, 33.0, 0.125, 0.125, 5.0, 0.5, 90.0, 10.0, 5.0, 200.0, 40.0),
        (1, "chp", "high", 3, 12.0, 0.0, 25.0, 43.0, 0.125, 0.125, 5.0, 0.5, 90.0, 10.0, 5.0, 200.0, 40.0),
        # odd rows: a one-point segment and a flat-heat battery segment with a repeated point
        (1, "bat", "one", 1, 5.0, 1.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 40.0),
        (1, "bat", "flat", 1, 0.0, 1.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 40.0),
        (1, "bat", "flat", 2, 10.0, 3.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 40.0),
        (1, "bat", "flat", 2, 10.0, 3.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 40.0),
    ]
    return spark.createDataFrame(rows, COLS)


def test_segment_curve_example(spark):
    c = {(r.unit, r.segment): r for r in segment_curves(chp_points(spark)).collect()}
    low = c[("chp", "low")]
    assert low.a_qp == pytest.approx(0.5) and low.b_qp == pytest.approx(-1)
    assert low.a_qf == pytest.approx(1.7) and low.b_qf == pytest.approx(-1)
    assert low.direction == 1 and low.ramp_up == pytest.approx(7.5) and low.anc_cost == 40.0
    assert low.node == 2


def test_degenerate_fits(spark):
    fits = {(r.segment, r.x, r.y): r for r in line_fits(chp_points(spark)).collect()}
    one = fits[("one", "q", "p")]
    assert one.n == 1 and one.slope is None and one.intercept is None
    flat = fits[("flat", "q", "p")]
    assert flat.n == 3 and flat.slope == 0 and flat.intercept == pytest.approx(20 / 3)


def test_envelope_example(spark):
    env = {r.unit: r for r in unit_envelopes(segment_curves(chp_points(spark))).collect()}
    chp = env["chp"]
    assert chp.p_abs == pytest.approx(17) and chp.p_lb == 0 and chp.p_ub == pytest.approx(17)
    assert chp.q_ub == pytest.approx(31) and chp.f_ub == pytest.approx(43)
