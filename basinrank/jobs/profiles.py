"""Jobs that populate the profile and site tables. Existing rows take precedence over new ones, even on reruns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basinrank.errors import EmptyInputError
from basinrank.functions.text import null_if_empty
from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.jobs.stored import StoredTable
from basinrank.operators.keyed import anti_join
from basinrank.plans import profiles, universe, vendor
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.readers import OTHER_COLUMNS, read_csv
from basinrank.sources.scratch import pin
from basinrank.sources.tables import COMPANY_PROFILES, LISTINGS, SITES, VENDOR_RECORDS


def extract_profiles(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract sector and country from vendor records, dropping failed and duplicate records."""
    return vendor.profile_records(
        Inputs(spark, input_dir, settings).read(VENDOR_RECORDS)
    ).distinct()


def read_profile_files(
    spark: SparkSession, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Union manually maintained profile CSVs, whose schemas may differ. Empty strings become null."""
    df = read_csv(spark, required, COMPANY_PROFILES.as_required())
    df = df.unionByName(read_csv(spark, optional, COMPANY_PROFILES))
    return df.withColumns(
        {name: null_if_empty(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def populate_profiles(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill missing profiles with the sector and country from each usable symbol's first ``info`` response.

    Saves ``company_profiles.versions`` after each batch and resumes from it when rerun with the
    same ``output_dir``. Then adds default sites to ``sites.versions``. Returns all profiles.
    """
    return MasterData(
        Inputs(spark, input_dir, settings), Folder.for_output(spark, output_dir)
    ).fill()


def populate_profiles_quota(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the next ``settings.profile_quota`` unprofiled symbols from the ``overview`` feed.

    Appends their profiles to ``company_profiles.versions`` and their default sites to ``sites.versions``,
    skipping the write for a table with no new rows. Returns the outcome for each symbol.
    """
    return MasterData(
        Inputs(spark, input_dir, settings), Folder.for_output(spark, output_dir)
    ).spend_quota()


def default_sites(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add a default home-country site for each profiled company that has no sites.

    Saves and returns the full site table, ``sites.versions``, with duplicate sites merged.
    """
    data = Inputs(spark, input_dir, settings)
    return MasterData(data, Folder.for_output(spark, output_dir)).add_default_sites(
        data.profiles
    )


class MasterData:
    """Reads and appends to the profile and site tables during a single run."""

    def __init__(self, data: Inputs, output: Folder) -> None:
        self._data = data
        self._output = output

    @cached_property
    def profiles(self) -> StoredTable:
        """The profile table."""
        return StoredTable(
            self._data, self._output, self._data.profile_table, profiles.stored_profiles
        )

    @cached_property
    def sites(self) -> StoredTable:
        """The site table."""
        return StoredTable(self._data, self._output, SITES, profiles.stored_sites)

    def fill(self) -> DataFrame:
        """Backfill missing profiles in batches, then add default sites. See ``populate_profiles``."""
        usable_symbols = pin(universe.get_usable_symbols(self._data.read(LISTINGS)))
        if usable_symbols.isEmpty():
            raise EmptyInputError(
                "No listed symbol is usable, so there is nothing to profile"
            )
        records = self._data.read(VENDOR_RECORDS)
        existing = self.profiles.resume()
        new_profiles = profiles.mark_as_added(
            profiles.get_first_vendor_profiles(
                anti_join(usable_symbols, existing), records, vendor.INFO
            ),
            existing,
        )
        merged = self.profiles.append_in_batches(
            new_profiles, self._data.settings.symbols_per_batch
        )
        self.add_default_sites(merged)
        return merged.drop(OTHER_COLUMNS)

    def spend_quota(self) -> DataFrame:
        """Backfill profiles and default sites up to the quota. See ``populate_profiles_quota``."""
        data = self._data
        requested_symbols = pin(
            profiles.select_next_unprofiled(
                data.companies, self.profiles.read(), data.settings.profile_quota
            )
        )
        new_profiles = pin(
            profiles.get_first_vendor_profiles(
                requested_symbols, data.read(VENDOR_RECORDS), vendor.OVERVIEW
            )
        )
        new_sites = pin(profiles.build_default_sites(new_profiles, self.sites.read()))
        # Write sites first: a symbol stays pending until its profile is saved, so a crash between writes loses no data.
        _append_rows(self.sites, new_sites)
        _append_rows(self.profiles, new_profiles)
        return profiles.report_quota_outcomes(
            requested_symbols, new_profiles, new_sites
        )

    def add_default_sites(self, current_profiles: DataFrame) -> DataFrame:
        """Append missing default sites and return the full site table. See the ``default_sites`` job."""
        _append_rows(
            self.sites,
            pin(profiles.build_default_sites(current_profiles, self.sites.resume())),
        )
        return self.sites.read().drop(OTHER_COLUMNS)


def _append_rows(table: StoredTable, new_rows: DataFrame) -> None:
    if not new_rows.isEmpty():
        table.versions.append(profiles.mark_as_added(new_rows, table.resume()))
