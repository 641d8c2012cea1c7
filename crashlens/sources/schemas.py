"""Declared schemas of the three crash feeds.

Column names are the feeds' own, lower case, in feed order. Persons and
units bind by position, so order matters. Crash numbers have 11 digits and
more, hence 64-bit. The damages feed has no declared schema: its columns
are read as text under the names in its header.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType(), "string": T.StringType()}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Persons feed: 32 columns in feed order.
PERSONS_SCHEMA = _struct(
    "crash_id bigint, unit_nbr int, prsn_nbr int, prsn_type_id string, "
    "prsn_occpnt_pos_id string, prsn_injry_sev_id string, prsn_age int, "
    "prsn_ethnicity_id string, prsn_gndr_id string, prsn_ejct_id string, "
    "prsn_rest_id string, prsn_airbag_id string, prsn_helmet_id string, "
    "prsn_sol_fl string, prsn_alc_spec_type_id string, "
    "prsn_alc_rslt_id string, prsn_bac_test_rslt double, "
    "prsn_drg_spec_type_id string, prsn_drg_rslt_id string, "
    "drvr_drg_cat_1_id string, prsn_death_time string, "
    "incap_injry_cnt int, nonincap_injry_cnt int, poss_injry_cnt int, "
    "non_injry_cnt int, unkn_injry_cnt int, tot_injry_cnt int, "
    "death_cnt int, drvr_lic_type_id string, drvr_lic_state_id string, "
    "drvr_lic_cls_id string, drvr_zip int")

# Units feed: 37 columns in feed order.
UNITS_SCHEMA = _struct(
    "crash_id bigint, unit_nbr int, unit_desc_id string, "
    "veh_parked_fl string, veh_hnr_fl string, veh_lic_state_id string, "
    "vin string, veh_mod_year int, veh_color_id string, "
    "veh_make_id string, veh_mod_id string, veh_body_styl_id string, "
    "emer_respndr_fl string, ownr_zip int, fin_resp_proof_id string, "
    "fin_resp_type_id string, veh_dmag_area_1_id double, "
    "veh_dmag_scl_1_id string, force_dir_1_id int, "
    "veh_dmag_area_2_id string, veh_dmag_scl_2_id string, "
    "force_dir_2_id int, veh_inventoried_fl string, "
    "veh_transp_name string, veh_transp_dest string, "
    "contrib_factr_1_id string, contrib_factr_2_id string, "
    "contrib_factr_p1_id string, veh_trvl_dir_id string, "
    "first_harm_evt_inv_id string, incap_injry_cnt int, "
    "nonincap_injry_cnt int, poss_injry_cnt int, non_injry_cnt int, "
    "unkn_injry_cnt int, tot_injry_cnt int, death_cnt int")

# Damages feed: the two columns the analyses use; a real file may carry more.
DAMAGES_SCHEMA = _struct("crash_id string, damaged_property string")
