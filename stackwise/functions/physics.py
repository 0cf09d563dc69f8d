"""Electrolyser physics as column expressions over measured frames.

Constants of the five-cell PEM stack model the plant is designed around:
cells N, reversible cell voltage U (V), cell resistance R (ohm), reference
current I_ref (A), Faraday efficiency eta, Faraday constant F (C/mol), gas
constant R_gas (J/mol/K), temperature T (K), atmospheric pressure P_atm (Pa),
tank volume V_tank (m3), share of produced hydrogen captured in the tank,
panel area (m2) and panel efficiency of the solar supply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_CELLS = 5
U_REV = 1.23
R_CELL = 0.4
I_REF = 1.8
ETA_FARADAY = 0.95
FARADAY = 96485.33212
R_GAS = 8.31446261815324
T_KELVIN = 298.15
P_ATM = 101325.0
V_TANK = 0.05
TANK_CAPTURE = 0.9
PANEL_AREA = 40.0
PANEL_EFFICIENCY = 0.9
O2_PER_H2 = 0.495
WATER_PER_AMP_REF = 1.2

# Hydrogen heating value chain of the efficiency measure: L/min -> m3/s -> kg/s -> kWh/kg -> W.
H2_DENSITY = 0.08988
H2_KWH_PER_KG = 39.4


def process_power(voltage: Column, current: Column) -> Column:
    return voltage * current


def process_ratio(h2: Column, o2: Column) -> Column:
    """H2/O2 flow ratio, 0 unless O2 flows; NULL when either flow is NULL."""
    return F.when(h2.isNull() | o2.isNull(), F.lit(None).cast("double")).when(o2 > 0, h2 / o2).otherwise(0.0)


def process_efficiency(h2: Column, power: Column) -> Column:
    """The frame efficiency measure, 0 unless power is positive; NULL on NULL input."""
    value = h2 / 60 * 0.001 * H2_DENSITY * H2_KWH_PER_KG * 1000 / F.when(power > 0, power)
    return F.when(h2.isNull() | power.isNull(), F.lit(None).cast("double")).when(power > 0, value).otherwise(0.0)


def expected_stack_voltage(current: Column) -> Column:
    return F.lit(N_CELLS) * (F.lit(U_REV) + F.lit(R_CELL) * current)


def expected_h2_flow(current: Column) -> Column:
    """Hydrogen flow (L/min) produced by ``current`` at standard conditions."""
    return (
        F.lit(ETA_FARADAY) * N_CELLS * current / (2 * FARADAY) * R_GAS * T_KELVIN / P_ATM * 60000
    )


def expected_current(irradiance: Column) -> Column:
    """Current the solar supply can drive, capped at the reference current."""
    pv = F.lit(5.0) * (irradiance / 1000) * PANEL_AREA * PANEL_EFFICIENCY
    capped = F.least(F.lit(I_REF), pv / (F.lit(N_CELLS) * (F.lit(U_REV) + F.lit(R_CELL) * I_REF)))
    return F.when(irradiance.isNotNull(), capped)


def tank_moles_from_bar(bar: Column) -> Column:
    return bar * 1e5 * V_TANK / (R_GAS * T_KELVIN)


def tank_bar_from_moles(moles: Column) -> Column:
    return moles * R_GAS * T_KELVIN / V_TANK / 1e5


def h2_moles_per_second(current: Column) -> Column:
    return F.lit(ETA_FARADAY) * N_CELLS * current / (2 * FARADAY)
