import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridflex.operators import settlement

SEG = "struct<a_qp:double,b_qp:double,a_qf:double,b_qf:double,q_min:double,e_max:double,direction:int,p_mc:double,cv:double,q_mc:double,f_mc:double>"


def test_thermal_flows_and_costs_example(spark):
    df = spark.createDataFrame(
        [("plant", 1, 0.0, 20.0, 0.0, 0.0, 1.0, 5.0, 800.0, 0.0, 1, 1000.0),
         ("heat_pump", 1, -3.0, 12.0, 0.0, 0.0, 1.0, 0.0, 800.0, 150.0, 0, 50.0)],
        "kind string, is_on int, pl double, ql double, bypass double, condens double, avail double, max_cv double, "
        "spot double, tariff double, start int, start_cost double",
    )
    seg = F.when(F.col("kind") == "plant", F.struct(
        F.lit(0.5).alias("a_qp"), F.lit(-1.0).alias("b_qp"), F.lit(1.7).alias("a_qf"), F.lit(-1.0).alias("b_qf"),
        F.lit(10.0).alias("q_min"), F.lit(0.0).alias("e_max"), F.lit(1).alias("direction"), F.lit(10.0).alias("p_mc"),
        F.lit(5.0).alias("cv"), F.lit(5.0).alias("q_mc"), F.lit(200.0).alias("f_mc"),
    )).otherwise(F.struct(
        F.lit(-0.25).alias("a_qp"), F.lit(0.0).alias("b_qp"), F.lit(0.0).alias("a_qf"), F.lit(0.0).alias("b_qf"),
        F.lit(0.0).alias("q_min"), F.lit(0.0).alias("e_max"), F.lit(-1).alias("direction"), F.lit(10.0).alias("p_mc"),
        F.lit(0.0).alias("cv"), F.lit(0.0).alias("q_mc"), F.lit(0.0).alias("f_mc"),
    )).cast(SEG)
    df = df.withColumn("seg", seg)
    flows = settlement.flow_columns(F.col("kind"), F.col("is_on"), F.col("seg"), F.col("pl"), F.col("ql"),
                                    F.col("bypass"), F.col("condens"), F.col("avail"), F.col("max_cv"))
    df = df.withColumns(flows)
    df = df.withColumns({"power_cost": settlement.power_cost_column(), "heat_cost": settlement.heat_cost_column(),
                         "fuel_cost": settlement.fuel_cost_column()})
    chp, hp = df.collect()
    assert chp.p_line == pytest.approx(9) and chp.p == pytest.approx(9) and chp.f == pytest.approx(33)
    assert chp.power_cost == pytest.approx(-7110) and chp.heat_cost == pytest.approx(100)
    assert chp.fuel_cost == pytest.approx(6600)
    assert chp.power_cost + chp.heat_cost + chp.fuel_cost + chp.start * chp.start_cost == pytest.approx(590)
    assert hp.p == pytest.approx(-3) and hp.power_cost == pytest.approx(2880)


def test_soc_and_wear_example(spark):
    df = spark.createDataFrame([(1, 0, "bat", 1, -7.0), (1, 0, "bat", 2, 7.2)],
                               "site_id bigint, scenario_id int, unit string, h int, e double")
    df = df.withColumns({"ts": F.make_timestamp_ntz(F.lit(2024), F.lit(10), F.lit(1), F.col("h"), F.lit(0), F.lit(0)),
                         "kind": F.lit("battery"), "initial": F.lit(10.0), "capacity": F.lit(20.0)})
    bands = F.array(*[F.struct(F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), F.lit(c).alias("cost"))
                      for lo, hi, c in [(0.0, 0.25, 8.0), (0.25, 0.75, 0.0), (0.75, 1.0, 16.0)]])
    out = settlement.with_wear(settlement.with_soc(df).withColumn("soc_bands", bands)).orderBy("ts").collect()
    assert [r.soc for r in out] == pytest.approx([17.0, 9.8])
    assert [r.wear_cost for r in out] == [16.0, 0.0] and [r.band for r in out] == [2, 1]
    edge = spark.range(1).select(F.lit(5.0).alias("soc"), F.lit(20.0).alias("capacity"), bands.alias("soc_bands"))
    assert settlement.with_wear(edge).first().wear_cost == 0.0
