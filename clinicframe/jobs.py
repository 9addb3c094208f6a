"""Report jobs over a warehouse folder.

Each function takes a SparkSession and the folder that holds the warehouse's
Parquet tables, and returns the report as a lazy DataFrame. The functions only
wire tables to the plans in :mod:`clinicframe.plans`; all logic lives there.
"""

from __future__ import annotations

import uuid
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.operators import calendar as cal_ops
from clinicframe.operators import ingest
from clinicframe.operators.appointment_tables import AppointmentTables, load_new_files
from clinicframe.operators.ordering import ordered_report
from clinicframe.plans import access, billing, care_gap, feed, feed_history, forecast, identity, kpi, no_show, \
    order_outcomes, pcp, reporting, usage, visits
from clinicframe.session import new_work_dir, shared_dir, stored
from clinicframe.sources.delimited import parse_lines
from clinicframe.sources.tables import Warehouse


def _wh(spark: SparkSession, warehouse_dir: str | Warehouse) -> Warehouse:
    return warehouse_dir if isinstance(warehouse_dir, Warehouse) else Warehouse(spark, warehouse_dir)


# Fiscal KPIs ---------------------------------------------------------------

def kpi_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monthly completed visits per specialty over the three fiscal years before the latest."""
    return kpi.kpi_history(_wh(spark, warehouse_dir).appointments)


def kpi_current(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Seasonal monthly targets for the current fiscal year beside year-to-date actuals."""
    return ordered_report(kpi.kpi_current(_wh(spark, warehouse_dir).appointments),
                          ["dept_specialty_name", "month_start"])


# New-patient access ----------------------------------------------------------

def _encounters(w: Warehouse) -> DataFrame:
    return access.eligible_encounters(w.appointments, w.charges, w.procedure_catalog, w.dim_date)


def eligible_encounters(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Billed visit encounters from 2022 on, classed new patient or follow-up, with wait bucket."""
    return _encounters(_wh(spark, warehouse_dir))


def access_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monthly new-patient wait buckets, share within ten days, new-patient ratio and median wait."""
    return ordered_report(access.access_monthly(_encounters(_wh(spark, warehouse_dir))), ["year_month"])


def access_monthly_by_specialty(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """New-patient count, share within ten days and median wait per month and provider specialty."""
    return access.new_patient_access_by(_encounters(_wh(spark, warehouse_dir)), "provider_specialty")


def access_monthly_by_department(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """New-patient count, share within ten days and median wait per month and department."""
    return access.new_patient_access_by(_encounters(_wh(spark, warehouse_dir)), "department_name")


def new_patient_business_day_wait(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Median business days from booking to visit for new-patient encounters, per month."""
    w = _wh(spark, warehouse_dir)
    return access.new_patient_business_day_wait(_encounters(w), w.dim_date)


def approx_new_patient_wait_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Approximate median and 90th percentile new-patient wait per month."""
    return access.approx_wait_quantiles(_encounters(_wh(spark, warehouse_dir)))


# Calendar ----------------------------------------------------------------------

def calendar_integrity_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row: size, span, missing and repeated days, business days and bad month starts of dim_date."""
    return cal_ops.calendar_integrity(_wh(spark, warehouse_dir).dim_date)


def business_days_booking_lead(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Business days between booking and appointment, end day counted and not."""
    w = _wh(spark, warehouse_dir)
    return visits.business_days_booking_lead(w.appointments, w.dim_date)


# Primary-care gaps -------------------------------------------------------------

def _unassigned(w: Warehouse) -> DataFrame:
    return care_gap.unassigned_patients(w.appointments, w.pcp_snapshot, w.patients, w.nurse_only_patients)


def unassigned_patients(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Patients seen in primary care without a real PCP in the last three years, and their later PCP."""
    return _unassigned(_wh(spark, warehouse_dir))


def unassigned_patient_days(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per patient per day without a PCP, up to assignment or the as-of date."""
    w = _wh(spark, warehouse_dir)
    return care_gap.unassigned_patient_days(_unassigned(w), w.dim_date)


def unassigned_daily_census(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Distinct patients without a PCP on each day."""
    w = _wh(spark, warehouse_dir)
    return care_gap.unassigned_daily_census(_unassigned(w), w.dim_date)


def pcp_gap_closure_rate(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per month of last unassigned visit: patients, later assigned, median days to assignment."""
    return care_gap.pcp_gap_closure_rate(_unassigned(_wh(spark, warehouse_dir)))


# Appointment volume and outcomes -------------------------------------------------

def approx_distinct_patients_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows and approximate distinct patients per specialty and month."""
    return visits.approx_distinct_patients_monthly(_wh(spark, warehouse_dir).appointments)


def future_booking_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Booked future appointments per department and week after the as-of date."""
    return visits.future_booking_load(_wh(spark, warehouse_dir).appointments)


def provider_daily_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Booked, completed, no-show and canceled appointments per visit provider and day."""
    return visits.provider_daily_load(_wh(spark, warehouse_dir).appointments)


def department_status_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Appointments per department and month by status, as a wide table."""
    return visits.department_status_monthly(_wh(spark, warehouse_dir).appointments)


def no_show_rate_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """No-show rate per specialty and month up to the as-of date."""
    return visits.no_show_rate_monthly(_wh(spark, warehouse_dir).appointments)


def rolling_12_month_volume(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Completed visits per specialty and month with the trailing twelve-month total."""
    return visits.rolling_12_month_volume(_wh(spark, warehouse_dir).appointments)


def return_visit_within_30_days(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Share of completed visits followed by another completed visit within 30 days."""
    return visits.return_visit_within_30_days(_wh(spark, warehouse_dir).appointments)


def patient_encounter_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per patient: appointments by outcome, first and last completed visit, specialties seen."""
    return visits.patient_encounter_summary(_wh(spark, warehouse_dir).appointments)


def first_specialty_visit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """First completed visit of each patient in each specialty."""
    return visits.first_specialty_visit(_wh(spark, warehouse_dir).appointments)


def department_monthly_wait(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Exact median and 90th percentile booking lead days per department and month."""
    return visits.department_monthly_wait(_wh(spark, warehouse_dir).appointments)


def age_at_visit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Patient age in completed years on the day of each appointment."""
    w = _wh(spark, warehouse_dir)
    return visits.age_at_visit(w.appointments, w.patients)


def patient_age_band_visits(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Completed visits per specialty and patient age band at the visit."""
    w = _wh(spark, warehouse_dir)
    return visits.patient_age_band_visits(w.appointments, w.patients)


def visits_by_year(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Patient-by-year matrix (2021-2024) of completed visits with the busiest provider."""
    return usage.visits_by_year(_wh(spark, warehouse_dir).appointments)


def patient_yearly_visits(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Completed visits and providers per patient and calendar year."""
    return usage.patient_yearly_visits(_wh(spark, warehouse_dir).appointments)


# Order sets ----------------------------------------------------------------------

def order_set_usage(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Orders by type per encounter and order set, one count column per order type."""
    return usage.order_set_usage(_wh(spark, warehouse_dir).order_set_events)


def order_type_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Orders per fiscal month by order type."""
    return usage.order_type_monthly(_wh(spark, warehouse_dir).order_set_events)


def protocol_usage_by_provider(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Use of each order-set protocol per ordering provider."""
    return usage.protocol_usage_by_provider(_wh(spark, warehouse_dir).order_set_events)


def top_protocols_by_subdivision(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The three most used protocols in each subdivision, by encounters."""
    return usage.top_protocols_by_subdivision(_wh(spark, warehouse_dir).order_set_events)


# Charges --------------------------------------------------------------------------

def encounter_charge_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Lines, amount, units, distinct codes and first service date per encounter."""
    return billing.encounter_charge_totals(_wh(spark, warehouse_dir).charges)


def charge_revenue_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Charge lines, encounters and amount per service month and code class."""
    return billing.charge_revenue_monthly(_wh(spark, warehouse_dir).charges)


def em_level_distribution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Office visit code levels per visit provider and service year."""
    w = _wh(spark, warehouse_dir)
    return billing.em_level_distribution(w.charges, w.appointments)


def orphan_charges(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Charge lines whose encounter is absent from the appointment table."""
    w = _wh(spark, warehouse_dir)
    return billing.orphan_charges(w.charges, w.appointments)


def charges_missing_procedure(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Billed procedure ids missing from the catalog, with their volume."""
    w = _wh(spark, warehouse_dir)
    return billing.charges_missing_procedure(w.charges, w.procedure_catalog)


def duplicate_charge_lines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Charge line ids occurring more than once, with copies and distinct versions."""
    return billing.duplicate_charge_lines(_wh(spark, warehouse_dir).charges)


def unbilled_completed_encounters(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Completed visits up to the as-of date without a visit-level charge code."""
    w = _wh(spark, warehouse_dir)
    return billing.unbilled_completed_encounters(w.appointments, w.charges)


def approx_top_cpt_codes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The ten most billed procedure codes per service year, with line counts."""
    return billing.top_cpt_codes(_wh(spark, warehouse_dir).charges)


# PCP snapshots ----------------------------------------------------------------------

def pcp_latest_snapshot(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Current primary-care assignment per patient."""
    return pcp.pcp_latest_snapshot(_wh(spark, warehouse_dir).pcp_snapshot)


def pcp_panel_size(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Panel size per primary-care provider."""
    return pcp.pcp_panel_size(_wh(spark, warehouse_dir).pcp_snapshot)


def pcp_assignment_episodes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Contiguous episodes of the same PCP status and provider per patient."""
    return pcp.pcp_assignment_episodes(_wh(spark, warehouse_dir).pcp_snapshot)


# Daily appointment feed: ingest ------------------------------------------------------

def run_appointment_ingest(spark: SparkSession, warehouse_dir: str, root: str | None = None) -> AppointmentTables:
    """Apply the daily files that are new or changed since they were last applied to the appointment tables under root.

    By default these lie under the shared folder at a place that follows from the
    warehouse's, so a later report only checks the files and reads the tables.
    """
    w = _wh(spark, warehouse_dir)
    if w.ingested:
        return w.ingested
    root = root or f"{shared_dir(spark)}/appointment-tables-{zlib.crc32(w.base_dir.encode()):08x}"
    return load_new_files(AppointmentTables(spark, root), w.appointment_drops)


def ingest_daily_file(spark: SparkSession, warehouse_dir: str, source_file: str | None = None, root: str | None = None) -> DataFrame:
    """Apply one daily file (the last by default) on top of all earlier ones; returns its load-log row."""
    drops = _wh(spark, warehouse_dir).appointment_drops
    files = ingest.file_names(drops)
    name = source_file or (files[-1] if files else "")
    tables = AppointmentTables(spark, root or new_work_dir(spark, "appointment-tables"))
    load_new_files(tables, drops.filter(F.col("source_file") < name))
    tables.load(drops, [f for f in files if f == name])
    return tables.log().filter(F.col("file_name") == name)


def load_appointment_file_lines(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw file lines in the 51 declared columns, or with the reason why a line was rejected.

    Accepted rows are also written to out_dir/appointments, rejected lines whole to out_dir/quarantine.
    """
    out = out_dir or new_work_dir(spark, "appointment-lines")
    parsed = parse_lines(_wh(spark, warehouse_dir).appointment_file_lines)
    values = [f for f in parsed.columns if f not in ("line_id", "source_file", "line", "reject_reason")]
    judged = parsed.withColumn("reject_reason", ingest.row_reason(F.col("reject_reason")))
    judged = stored(judged.withColumns({c: F.when(F.col("reject_reason").isNull(), F.col(c)) for c in values}), "parsed-lines")
    accepted = F.col("reject_reason").isNull()
    judged.filter(accepted).drop("line", "reject_reason").write.parquet(f"{out}/appointments")
    judged.filter(~accepted).select("line_id", "source_file", "line", "reject_reason").write.parquet(f"{out}/quarantine")
    return judged.select("line_id", "source_file", "reject_reason", *values)


def appointment_version_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every version of each encounter's row with the dates between which it held."""
    store = run_appointment_ingest(spark, warehouse_dir)
    return feed_history.appointment_version_history(store.accepted(), store.applied_files())


def completed_visit_restatements(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """How each daily file changes the monthly completed visits per specialty."""
    store = run_appointment_ingest(spark, warehouse_dir)
    return feed_history.completed_visit_restatements(store.accepted(), store.applied_files())


def provider_overbooking(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per visit provider and day: appointments, the most at one moment and the minutes double-booked."""
    return feed_history.provider_overbooking(_ingested(spark, warehouse_dir, ["visit_prov_id", "appt_time", "appt_length", "appt_status"]))


def referral_completion(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Share of referrals that led to a completed visit, and the median days until then."""
    w = _wh(spark, warehouse_dir)
    return order_outcomes.referral_completion(w.order_set_events, w.appointments)


def order_set_adoption(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Share of completed visits with an order set, per provider specialty and fiscal month."""
    w = _wh(spark, warehouse_dir)
    return order_outcomes.order_set_adoption(w.appointments, w.order_set_events, w.provider_directory, w.dim_date)


def ingest_appointment_drops(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Upsert every daily appointment file, in order, into one cleaned appointment table."""
    return run_appointment_ingest(spark, warehouse_dir).table()


def appointment_load_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Inserted and updated row counts per daily file, as appended by the ingest."""
    return run_appointment_ingest(spark, warehouse_dir).log()


def appointment_change_capture(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Merge action per daily file and accepted encounter key, as captured by the ingest."""
    return run_appointment_ingest(spark, warehouse_dir).changes()


def appointment_drop_validation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rejected daily-file rows per file, key and reason, from the ingest's quarantine table."""
    return ingest.rejection_summary(run_appointment_ingest(spark, warehouse_dir).quarantine())


def _ingested(spark: SparkSession, warehouse_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The committed appointment table, its ``keep`` columns and csn."""
    return run_appointment_ingest(spark, warehouse_dir).table(keep)


CYCLE_COLUMNS = ["appt_status", "department_name", "appt_time", "checkin_dttm", "roomed_dttm", "phys_enter_dttm",
                 "visit_end_dttm", "checkout_dttm"]
VITAL_COLUMNS = ["mrn", "appt_time", "appt_status", "bp_systolic", "bp_diastolic", "temperature", "pulse", "weight",
                 "height", "respirations", "bmi"]
CANCEL_COLUMNS = ["appt_status", "appt_canc_dttm", "appt_time", "cancel_reason"]


def clean_appointment_text(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every raw feed row with '.0' stripped from plan and payer ids and text NULL as null."""
    return feed.clean_appointment_text(_wh(spark, warehouse_dir).appointment_drops)


def drop_file_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per daily file: rows, distinct rows, missing keys, distinct keys, late rows."""
    return feed.drop_file_profile(_wh(spark, warehouse_dir).appointment_drops)


def null_text_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per text column of the feed: null, text NULL, blank and filled counts."""
    return feed.null_text_profile(_wh(spark, warehouse_dir).appointment_drops)


def late_arriving_drop_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Raw rows imported before the date of the file that carried them."""
    return feed.late_arriving_drop_rows(_wh(spark, warehouse_dir).appointment_drops)


def encounter_status_timeline(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """How each encounter's status moved across the daily files."""
    return feed.encounter_status_timeline(run_appointment_ingest(spark, warehouse_dir).accepted())


def stale_version_overwrites(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Encounters set back to Scheduled by their last file after an earlier outcome."""
    return feed.stale_version_overwrites(run_appointment_ingest(spark, warehouse_dir).accepted())


def drop_vs_reporting_status_mismatch(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Encounters whose ingested status disagrees with the reporting appointment table."""
    w = _wh(spark, warehouse_dir)
    store = run_appointment_ingest(spark, warehouse_dir)
    return feed.drop_vs_reporting_status_mismatch(store.table(["appt_status"]), store.accepted(), w.appointments)


def visit_cycle_times(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Median clinic cycle times per department and month."""
    return feed.visit_cycle_times(_ingested(spark, warehouse_dir, CYCLE_COLUMNS))


def vital_signs_parse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Typed vital signs per completed encounter of the ingested table."""
    return feed.vital_signs_parse(_ingested(spark, warehouse_dir, VITAL_COLUMNS))


def payer_mix_by_fiscal_year(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Completed encounters per fiscal year and financial class with shares."""
    w = _wh(spark, warehouse_dir)
    return feed.payer_mix_by_fiscal_year(_ingested(spark, warehouse_dir, ["appt_status", "appt_time", "fin_class_name"]),
                                         w.dim_date)


def business_days_cancel_notice(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Business days of notice between each cancellation and its appointment."""
    w = _wh(spark, warehouse_dir)
    return feed.business_days_cancel_notice(_ingested(spark, warehouse_dir, CANCEL_COLUMNS), w.dim_date)


def cancellation_reasons_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cancellations per month and reason with median business days of notice."""
    w = _wh(spark, warehouse_dir)
    return feed.cancellation_reasons_monthly(_ingested(spark, warehouse_dir, CANCEL_COLUMNS), w.dim_date)


# Identity, model and forecast ------------------------------------------------------

def patient_identity_linkage(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Connected clusters of clinical and billing patient ids that share encounters."""
    w = _wh(spark, warehouse_dir)
    return identity.patient_identity_linkage(w.appointments, w.charges)


def no_show_risk_model(spark: SparkSession, warehouse_dir: str, model_path: str | None = None) -> DataFrame:
    """Train a no-show model on outcomes up to 2025-06-30, save it, score Jul-Oct 2025 visits."""
    w = _wh(spark, warehouse_dir)
    path = model_path or new_work_dir(spark, "no-show-model")
    return no_show.train_and_score(w.appointments, w.patients, path)


def visit_volume_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Forecast completed visits per specialty and month of the next fiscal year."""
    return forecast.visit_volume_forecast(_wh(spark, warehouse_dir).appointments)


def build_reporting_appointments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The reporting appointment table derived from the ingested daily feed."""
    w = _wh(spark, warehouse_dir)
    return reporting.build_reporting_appointments(_ingested(spark, warehouse_dir), w.dim_date, w.department_directory,
                                                  w.provider_directory)


def refresh_clinic_reports(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily entry point: ingest pending daily files, rebuild the reporting table, rewrite the reports.

    Reports that read appointments use the reporting table rebuilt from the refreshed
    ingest, those of the daily feed the tables that this ingest wrote; the others read the
    warehouse tables. The appointment tables under ``out_dir`` are kept between runs, so a daily
    run applies only new and changed files; each run writes its reports, a few at a time, to a
    new run folder. Returns a manifest (report, path, n_rows) of the written tables.
    """
    w = _wh(spark, warehouse_dir)
    root = out_dir or new_work_dir(spark, "clinic-reports")
    ingested = run_appointment_ingest(spark, warehouse_dir, f"{root}/appointment-tables")
    run_dir = f"{root}/reports/run-{uuid.uuid4().hex[:12]}"
    rpt_path = f"{run_dir}/reporting_appointments"
    reporting.build_reporting_appointments(ingested.table(), w.dim_date, w.department_directory,
                                           w.provider_directory).write.parquet(rpt_path)
    refreshed = Warehouse(spark, w.base_dir, ingested, appointments=spark.read.parquet(rpt_path))
    paths = {"reporting_appointments": rpt_path} | {report.__name__: f"{run_dir}/{report.__name__}" for report in REFRESHED}
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda report: report(spark, refreshed).write.parquet(paths[report.__name__]), REFRESHED))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def specialty_target_attainment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Visits against the seasonal monthly target per specialty, with the cumulative gap."""
    return ordered_report(kpi.specialty_target_attainment(_wh(spark, warehouse_dir).appointments),
                          ["dept_specialty_name", "month_start"])


def provider_no_show_rate(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """No-show rate per visit provider and fiscal quarter up to the as-of date."""
    return visits.provider_no_show_rate(_wh(spark, warehouse_dir).appointments)


#: Every report that the daily refresh writes.
REFRESHED = (
    kpi_history, kpi_current, eligible_encounters, access_monthly, access_monthly_by_specialty,
    access_monthly_by_department, new_patient_business_day_wait, unassigned_patients, unassigned_patient_days,
    unassigned_daily_census, pcp_gap_closure_rate, pcp_latest_snapshot, pcp_panel_size, visits_by_year,
    patient_yearly_visits, rolling_12_month_volume, no_show_rate_monthly, department_status_monthly,
    provider_daily_load, future_booking_load, order_set_usage, order_type_monthly, order_set_adoption,
    referral_completion, charge_revenue_monthly, encounter_charge_totals, unbilled_completed_encounters,
    specialty_target_attainment, provider_no_show_rate, appointment_load_log, return_visit_within_30_days,
    patient_encounter_summary, first_specialty_visit, department_monthly_wait, patient_age_band_visits,
    protocol_usage_by_provider, top_protocols_by_subdivision, em_level_distribution, pcp_assignment_episodes,
    visit_cycle_times, vital_signs_parse, payer_mix_by_fiscal_year, cancellation_reasons_monthly,
    provider_overbooking, visit_volume_forecast,
)
