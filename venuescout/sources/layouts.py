"""Source-to-target column mappings for the six CSV snapshots.

Headers are listed as normalized by `csv_files.column_name`, in target table order. A column keeps its name
unless listed in `renames`, and is loaded as a string unless listed in `kinds`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum


class ColumnKind(Enum):
    """The expected format of a column. Values are human-readable descriptions used for quarantined rows."""

    SHAPE = "a WKT polygon or multipolygon"
    POINT_OR_BLANK = "a WKT point or blank"
    NUMBER = "a number"
    NUMBER_OR_BLANK = "a number or blank"
    GROUPED_NUMBER = "a number with optional thousands commas"
    GROUPED_INTEGER_OR_BLANK = "a number that rounds to a 32-bit integer, or blank"


@dataclass(frozen=True, eq=False)
class CsvLayout:
    """Schema and load rules for a CSV snapshot. The `key` column identifies rows in reports.

    Rows with no value in the `required` column are dropped. If `needs_key` is set, rows with a blank key are rejected.
    """

    source: str
    table: str
    key: str
    headers: Sequence[str]
    renames: Mapping[str, str] = field(default_factory=dict)
    kinds: Mapping[str, ColumnKind] = field(default_factory=dict)
    required: str | None = None
    needs_key: bool = False


FOOTPRINTS = CsvLayout(
    source="raw_footprints",
    table="building_footprints",
    key="objectid",
    headers="""
        the_geom name bin doitt_id shape_area base_bbl objectid construction_year feature_code
        geometry_source ground_elevation height_roof last_edited_date last_status_type map_pluto_bbl length
    """.split(),
    renames={"the_geom": "geometry"},
    kinds={
        "the_geom": ColumnKind.SHAPE,
        "shape_area": ColumnKind.GROUPED_NUMBER,
        "ground_elevation": ColumnKind.GROUPED_NUMBER,
        "height_roof": ColumnKind.GROUPED_NUMBER,
        "length": ColumnKind.GROUPED_NUMBER,
    },
    required="the_geom",
)

LANDMARKS = CsvLayout(
    source="raw_landmarks",
    table="landmarks",
    key="bin",
    headers="""
        the_geom bin bbl borough block lot des_addres circa date_low date_high date_combo alt_date_1
        alt_date_2 arch_build own_devel alt_arch_1 alt_arch_2 altered style_prim style_sec style_oth
        mat_prim mat_sec mat_third mat_four mat_other use_orig use_other build_type build_oth build_nme
        notes hist_dist lm_orig lm_new shape_leng shape_area
    """.split(),
    renames={
        "the_geom": "geometry",
        "des_addres": "designated_address",
        "arch_build": "architect_builder",
        "own_devel": "owner_developer",
        "alt_arch_1": "alt_architect_1",
        "alt_arch_2": "alt_architect_2",
        "style_prim": "style_primary",
        "style_sec": "style_secondary",
        "style_oth": "style_other",
        "mat_prim": "material_primary",
        "mat_sec": "material_secondary",
        "mat_third": "material_third",
        "mat_four": "material_fourth",
        "mat_other": "material_other",
        "use_orig": "use_original",
        "build_type": "building_type",
        "build_oth": "building_type_other",
        "build_nme": "building_name",
        "hist_dist": "historic_district",
        "lm_orig": "landmark_original",
        "lm_new": "landmark_new",
        "shape_leng": "shape_length",
    },
    kinds={
        "the_geom": ColumnKind.SHAPE,
        "shape_leng": ColumnKind.GROUPED_NUMBER,
        "shape_area": ColumnKind.GROUPED_NUMBER,
    },
    required="the_geom",
)

CERTIFIED_BUSINESSES = CsvLayout(
    source="raw_sbs",
    table="sbs_certified_businesses",
    key="account_number",
    headers="""
        account_number vendor_formal_name vendor_dba first_name last_name telephone business_description
        certification certification_renewal_date ethnicity address_line_1 address_line_2 city state postcode
        mailing_address_line_1 mailing_address_line_2 mailing_city mailing_state mailing_zip website
        date_of_establishment aggregate_bonding_limit signatory_to_union_contracts id6_digit_naics_code
        naics_sector naics_subsector naics_title types_of_construction_projects_performed nigp_codes
        name_of_client_job_exp_1 largest_value_of_contract percent_self_performed_job_exp_1
        date_of_work_job_exp_1 description_of_work_job_exp_1
        name_of_client_job_exp_2 value_of_contract_job_exp_2 percent_self_performed_job_exp_2
        date_of_work_job_exp_2 description_of_work_job_exp_2
        name_of_client_job_exp_3 value_of_contract_job_exp_3 percent_self_performed_job_exp_3
        date_of_work_job_exp_3 description_of_work_job_exp_3
        capacity_building_programs enrolled_in_passport borough latitude longitude community_board
        council_district bin bbl census_tract_2020 neighborhood_tabulation_area_nta_2020
    """.split(),
    renames={
        "id6_digit_naics_code": "naics_code",
        "types_of_construction_projects_performed": "construction_project_types",
        "name_of_client_job_exp_1": "client_job_exp_1",
        "largest_value_of_contract": "largest_contract_value",
        "percent_self_performed_job_exp_1": "pct_self_performed_1",
        "date_of_work_job_exp_1": "date_of_work_1",
        "description_of_work_job_exp_1": "description_of_work_1",
        "name_of_client_job_exp_2": "client_job_exp_2",
        "value_of_contract_job_exp_2": "contract_value_2",
        "percent_self_performed_job_exp_2": "pct_self_performed_2",
        "date_of_work_job_exp_2": "date_of_work_2",
        "description_of_work_job_exp_2": "description_of_work_2",
        "name_of_client_job_exp_3": "client_job_exp_3",
        "value_of_contract_job_exp_3": "contract_value_3",
        "percent_self_performed_job_exp_3": "pct_self_performed_3",
        "date_of_work_job_exp_3": "date_of_work_3",
        "description_of_work_job_exp_3": "description_of_work_3",
        "neighborhood_tabulation_area_nta_2020": "nta_2020",
    },
    kinds={"latitude": ColumnKind.NUMBER, "longitude": ColumnKind.NUMBER},
)

LICENSES = CsvLayout(
    source="raw_licenses",
    table="issued_licenses",
    key="license_number",
    headers="""
        license_number business_name dba_trade_name business_unique_id business_category license_type
        license_status initial_issuance_date expiration_date details contact_phone address_type
        building_number street1 street2 street3 unit_type apt_suite city state zip_code borough
        community_board council_district bin bbl nta census_block_2010 census_tract_2010 latitude longitude
    """.split(),
    kinds={
        "latitude": ColumnKind.NUMBER_OR_BLANK,
        "longitude": ColumnKind.NUMBER_OR_BLANK,
    },
)

# Incremental updates to individual licenses. An update cannot be applied without its license number.
LICENSE_UPDATES = replace(LICENSES, source="license_updates", needs_key=True)

FOOD_STORES = CsvLayout(
    source="raw_food_stores",
    table="retail_food_stores",
    key="license_number",
    headers="""
        georeference county license_number operation_type establishment_type entity_name dba_name
        street_number street_name address_line_2 address_line_3 city state zip_code square_footage
    """.split(),
    renames={"georeference": "geometry"},
    kinds={
        "georeference": ColumnKind.POINT_OR_BLANK,
        "square_footage": ColumnKind.GROUPED_INTEGER_OR_BLANK,
    },
)

CORPORATIONS = CsvLayout(
    source="raw_corporations",
    table="active_corporations",
    key="dos_id",
    headers="""
        dos_id current_entity_name initial_dos_filing_date county jurisdiction entity_type
        dos_process_name dos_process_address_1 dos_process_address_2 dos_process_city dos_process_state
        dos_process_zip
        ceo_name ceo_address_1 ceo_address_2 ceo_city ceo_state ceo_zip
        registered_agent_name registered_agent_address_1 registered_agent_address_2 registered_agent_city
        registered_agent_state registered_agent_zip
        location_name location_address_1 location_address_2 location_city location_state location_zip
    """.split(),
    renames={
        "current_entity_name": "entity_name",
        "initial_dos_filing_date": "initial_filing_date",
    },
)

LAYOUTS = (
    FOOTPRINTS,
    LANDMARKS,
    CERTIFIED_BUSINESSES,
    LICENSES,
    FOOD_STORES,
    CORPORATIONS,
)
