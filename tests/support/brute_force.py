"""In-memory reference implementations that compute the expected output of each raw-file job."""

import hashlib
import math
import re
import zoneinfo
from collections import Counter, defaultdict
from itertools import batched, pairwise, permutations, zip_longest
from statistics import fmean

from pyspark.sql.types import LongType, StructType

from runlens import schema
from tests.support import json_model
from tests.support.compare import read_parquet_records
from tests.support.json_model import (
    UnusableDocumentError,
    format_example,
    label,
    nodes,
    text,
    coerce_to_type,
)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def items(parent: dict | None, field_name: str) -> list[dict]:
    """Return the elements of an array-of-structs field, treating null arrays and structs as empty."""
    return [item or {} for item in (parent or {}).get(field_name) or []]


def floors(run: dict) -> list[tuple[int, dict]]:
    acts = enumerate(run.get("map_point_history") or [], 1)
    return [(act, point or {}) for act, points in acts for point in points or []]


def first_state(point: dict) -> dict:
    return (items(point, "player_stats") or [{}])[0]


def named_offers(point: dict) -> list[tuple[int, str, bool]]:
    choices = enumerate(items(first_state(point), "card_choices"))
    offers = [
        (index, (choice.get("card") or {}).get("id"), bool(choice.get("was_picked")))
        for index, choice in choices
    ]
    return [offer for offer in offers if offer[1] is not None]


class Corpus:
    """Compute expected job results, with one method named after each job."""

    def __init__(self, folder: str):
        self.folder = folder
        self.listed = read_parquet_records(folder, "run_files")
        sorted_files = sorted(self.listed, key=lambda file: file["file_path"])
        self.files = {
            f["file_path"]: f
            for f in sorted_files
            if re.fullmatch(r"[^/]*/[^/]*\.run", f["file_path"])
        }
        self.documents = {}
        self.summaries = {}
        self.reasons = {}
        for path, file in self.files.items():
            try:
                self.documents[path] = json_model.load(file["raw_bytes"])
                self.summaries[path] = json_model.summarize_run_file(file)
            except UnusableDocumentError as error:
                self.reasons[path] = str(error)
        self.objects = {
            path: document
            for path, document in self.documents.items()
            if isinstance(document, dict)
        }
        self.runs = {
            path: coerce_to_type(self.objects[path], schema.RUN)
            for path in self.summaries
        }
        self.nodes = [
            (file, *node)
            for file, document in self.documents.items()
            for node in nodes(document)
        ]
        self.first_nodes = [
            (file, *n)
            for file, document in self.documents.items()
            for n in nodes(document, 10, True)
        ]
        self.texts = [
            (
                file,
                key,
                [
                    text(item)
                    for item in (value if isinstance(value, list) else [value])
                ],
            )
            for file, document in self.objects.items()
            for key, value in document.items()
        ]

    def version(self, file: str) -> int | None:
        return coerce_to_type(
            self.objects.get(file, {}).get("schema_version"), LongType()
        )

    def run_summary(self):
        return list(self.summaries.values())

    def run_preview(self):
        return self.run_summary()[:5]

    def quarantine_bad_files(self):
        return self.reasons.items()

    def stream_run_summary(self):
        yield from (
            (path, reason, *[None] * 7) for path, reason in self.reasons.items()
        )
        yield from (
            (path, None, *list(row.values())[1:])
            for path, row in self.summaries.items()
        )

    def ingest_counts(self):
        return [
            (
                len(self.listed),
                len(self.listed) - len(self.files),
                len(self.summaries),
                len(self.reasons),
            )
        ]

    def cause_of_death_counts(self):
        counts = Counter(
            row["killed_by"]
            for row in self.run_summary()
            if row["killed_by"] is not None
        )
        return [
            (*item, rank)
            for rank, item in enumerate(
                sorted(counts.items(), key=lambda item: (-item[1], item[0])), 1
            )
        ]

    def mean_acts_completed(self):
        acts = [row["acts_completed"] for row in self.run_summary()]
        return [(len(acts), fmean(acts) if acts else None)]

    def run_local_time(self):
        valid_zones = zoneinfo.available_timezones()
        profiles = read_parquet_records(self.folder, "profiles")
        zones = {
            row["profile_id"]: row["time_zone"]
            for row in profiles
            if row["time_zone"] in valid_zones
        }
        for path, file in self.files.items():
            if date := json_model.parse_file_date(path):
                zone = zones.get(file["profile_id"], "UTC")
                local_time = date.astimezone(zoneinfo.ZoneInfo(zone)).replace(
                    tzinfo=None
                )
                yield path, file["profile_id"], date, zone, local_time

    def extract_runs(self):
        passthrough_fields = "killed_by_event build_id platform_type run_time schema_version seed start_time was_abandoned win"
        for path, run in self.runs.items():
            players = items(run, "players")
            yield (
                path,
                self.files[path]["profile_id"],
                *list(self.summaries[path].values())[2:],
                *(run[name] for name in passthrough_fields.split()),
                (players or [{}])[0].get("character"),
                len(players),
                len(players) > 1,
                len(run["map_point_history"] or []),
                len(floors(run)),
            )

    def archive_run_files(self):
        for path in self.runs:
            yield path, int.from_bytes(
                hashlib.sha256(path.encode()).digest()[:7]
            ), self.files[path]["profile_id"]

    def extract_fields(self):
        fields = ("schema_version", "ascension", "game_mode", "modifiers", "win")
        return [
            (path, *map(coerce_to_type(document, schema.RUN).get, fields))
            for path, document in self.objects.items()
        ]

    def extract_floor_state(self):
        for path, run in self.runs.items():
            for floor, (act, point) in enumerate(floors(run), 1):
                for index, state in list(enumerate(items(point, "player_stats"))) or [
                    (None, {})
                ]:
                    yield path, act, floor, index, point.get("map_point_type"), *map(
                        state.get, schema.STATE_FIELDS
                    )

    def build_run_model(self):
        yield from (
            (path, reason, 0, 0, 0, 0, 0) for path, reason in self.reasons.items()
        )
        for path, run in self.runs.items():
            points = [point for _, point in floors(run)]
            states = [
                state for point in points for state in items(point, "player_stats")
            ]
            n_offers = sum(len(items(state, "card_choices")) for state in states)
            n_cards_gained = sum(len(items(state, "cards_gained")) for state in states)
            n_missing_states = sum(not items(point, "player_stats") for point in points)
            n_relics = sum(
                len(items(player, "relics")) for player in items(run, "players")
            )
            n_rooms = sum(len(items(point, "rooms")) for point in points)
            yield path, None, 1, len(
                states
            ) + n_missing_states, n_offers, n_relics, n_rooms + n_offers + n_cards_gained

    def performance_report(self):
        def mean_or_none(values):
            return fmean(values) if values else None

        solo_runs = [
            {**run, **self.summaries[path]}
            for path, run in self.runs.items()
            if len(items(run, "players")) == 1
        ]
        runs_with_outcome = (
            (items(run, "players")[0].get("character"), run)
            for run in solo_runs
            if run["win"] is not None
        )
        for character, runs in group_by_key(runs_with_outcome).items():
            wins = sum(run["win"] for run in runs)
            causes = [run["killed_by"] for run in runs if not run["win"]]
            cause_counts = Counter(
                cause for cause in causes if cause not in (None, "NONE.NONE")
            )
            yield (
                character,
                len(runs),
                wins,
                wins / len(runs),
                mean_or_none([len(floors(run)) for run in runs]),
                mean_or_none(
                    [run["last_gold"] for run in runs if run["last_gold"] is not None]
                ),
                mean_or_none(
                    [
                        picked
                        for run in runs
                        for _, point in floors(run)
                        for *_, picked in named_offers(point)
                    ]
                ),
                min(
                    cause_counts,
                    key=lambda cause, counts=cause_counts: (-counts[cause], cause),
                    default=None,
                ),
            )

    def strict_parse_gate(self):
        for folder, paths in group_by_key(
            (path.split("/")[0], path) for path in self.files
        ).items():
            invalid_paths = [path for path in paths if path not in self.objects]
            n_non_objects = sum(path in self.documents for path in invalid_paths)
            yield folder, len(paths), len(
                invalid_paths
            ) - n_non_objects, n_non_objects, min(
                invalid_paths, default=None
            ), not invalid_paths

    def key_types(self):
        return [
            (file, key, label(value))
            for file, document in self.objects.items()
            for key, value in document.items()
        ]

    def key_values(self):
        return [
            (file, key, *entry)
            for file, key, texts in self.texts
            for entry in enumerate(texts)
        ]

    def _by_key(self):
        for key, value_lists in group_by_key(
            (key, texts) for _, key, texts in self.texts
        ).items():
            yield key, value_lists, sorted(set().union(*value_lists))

    def key_sizes(self):
        for key, value_lists, _ in self._by_key():
            yield from (
                (key, size, n_files, n_files / len(value_lists))
                for size, n_files in Counter(map(len, value_lists)).items()
            )

    def key_domains(self):
        for key, value_lists, domain in self._by_key():
            occurrences, file_counts = (
                Counter(item for texts in value_lists for item in container(texts))
                for container in (list, set)
            )
            rows = [
                (key, value, n, occurrences[value], file_counts[value])
                for n, value in enumerate(domain, 1)
            ]
            yield from rows or [(key, None, None, 0, 0)]

    def key_count_profile(self):
        for key, value_lists, domain in self._by_key():
            pages = zip_longest(
                batched(domain, 100),
                batched((str(len(texts)) for texts in value_lists), 100),
                fillvalue=(),
            )
            yield from (
                (key, n, "; ".join(values), ", ".join(sizes))
                for n, (values, sizes) in enumerate(pages, 1)
            )

    def key_avg_profile(self):
        for key, value_lists, domain in self._by_key():
            for n, values in enumerate(list(batched(domain, 100)) or [()], 1):
                yield key, n, "; ".join(values), round(
                    sum(map(len, value_lists)) / len(value_lists), 2
                )

    def document_shapes(self):
        shapes_by_file = {
            file: sorted(f"{k}:{label(v)}" for k, v in doc.items())
            for file, doc in self.objects.items()
        }
        shapes = ((tuple(shape), file) for file, shape in shapes_by_file.items())
        for shape, files in group_by_key(shapes).items():
            yield files[0], list(shape), len(files), len(files) / len(self.objects)

    def path_profile(self):
        return {
            (path, label(value), depth) for _, path, depth, value in self.first_nodes
        }

    def path_outline(self):
        return [row for row in self.path_profile() if row[2] <= 3]

    def path_examples(self):
        groups = group_by_key(
            ((path, label(value)), (file, format_example(value)))
            for file, path, _, value in self.first_nodes
        )
        return {
            (*path_type, example)
            for path_type, examples in groups.items()
            for file, example in examples
            if file == examples[0][0]
        }

    def first_file_structure(self):
        first_file = min(self.documents, default=None)
        return {
            (file, path, label(v), depth, format_example(v))
            for file, path, depth, v in self.first_nodes
            if file == first_file
        }

    def merge_path_profiles(self):
        occurrences = (
            ((p, label(v), depth), f"{self.files[f]['landed_at']:%Y-%m}")
            for f, p, depth, v in self.first_nodes
        )
        return [
            (*key, len(set(months)), min(months), max(months))
            for key, months in group_by_key(occurrences).items()
        ]

    def walk_paths(self):
        groups = group_by_key(
            ((file, path, label(value), depth), format_example(value))
            for file, path, depth, value in self.nodes
        )
        return [
            (*key, len(examples), min(examples)) for key, examples in groups.items()
        ]

    def json_column_profile(self):
        groups = defaultdict(list)
        for row_id, event in enumerate(read_parquet_records(self.folder, "events")):
            try:
                for path, depth, value in nodes(
                    json_model.load((event["props"] or "").encode())
                ):
                    groups[path, label(value), depth].append((row_id, text(value)))
            except UnusableDocumentError:
                continue
        for key, occurrences in groups.items():
            row_ids, texts = map(set, zip(*occurrences, strict=True))
            yield *key, len(row_ids), len(occurrences), (
                None if key[1] in ("dict", "list") else len(texts)
            )

    def path_coverage(self):
        profiled_file_counts = Counter(
            path for _, path in {node[:2] for node in self.first_nodes}
        )
        all_nodes = (
            (p, (file, depth, v))
            for file, doc in self.documents.items()
            for p, depth, v in nodes(doc, math.inf)
        )
        for path, occurrences in group_by_key(all_nodes).items():
            files, depths, values = zip(*occurrences, strict=True)
            n_files = len(set(files))
            yield path, n_files, n_files / len(self.documents), len(
                occurrences
            ), values.count(None), max(depths), profiled_file_counts[path]

    def _files_by_pair(self):
        return group_by_key(
            ((path, label(value)), file) for file, path, _, value in self.nodes
        )

    def path_type_conflicts(self):
        groups = {
            path_type: files
            for path_type, files in self._files_by_pair().items()
            if path_type[1] != "NoneType"
        }
        for path, types in group_by_key(
            (path, (-len(files), type_name, files))
            for (path, type_name), files in groups.items()
        ).items():
            for rank, (_, type_name, files) in enumerate(
                sorted(types) if len(types) > 1 else []
            ):
                yield path, type_name, len(files), len(set(files)), min(
                    files
                ), rank == 0

    def stream_new_paths(self):
        for path_type, files in self._files_by_pair().items():
            arrivals = sorted(
                (self.files[file]["landed_at"], file) for file in set(files)
            )
            yield *path_type, len(arrivals), arrivals[0][0], arrivals[-1][0], arrivals[
                0
            ][1]

    def path_value_ranges(self):
        measure_by_type = {
            int: "number",
            float: "number",
            str: "text_length",
            list: "list_length",
            dict: "key_count",
        }
        keyed_values = (
            ((path, measure_by_type[type(value)]), value)
            for _, path, _, value in self.nodes
            if type(value) in measure_by_type
        )
        for (path, measure), values in group_by_key(keyed_values).items():
            measurements = [
                float(value if measure == "number" else len(value)) for value in values
            ]
            yield path, measure, len(measurements), measurements.count(0), min(
                measurements
            ), max(measurements), fmean(measurements)

    def schema_drift(self):
        file_counts = Counter(map(self.version, self.documents))
        schemas = defaultdict(Counter)
        for path_type, files in self._files_by_pair().items():
            for file in set(files) if path_type[1] != "NoneType" else ():
                schemas[self.version(file)][path_type] += 1
        for old, new in pairwise(sorted(file_counts.keys() - {None})):
            for present_in, absent_from, change in (
                (new, old, "added"),
                (old, new, "removed"),
            ):
                for path_type in (
                    schemas[present_in].keys() - schemas[absent_from].keys()
                ):
                    yield new, old, *path_type, change, schemas[present_in][
                        path_type
                    ], schemas[present_in][path_type] / file_counts[present_in]

    def schema_violations(self):
        def find_violations(path, value, data_type):
            for child_path, key, child in json_model.children(path, value):
                if isinstance(data_type, StructType) and key not in data_type.names:
                    yield child_path, "unknown_key", label(child)
                    continue
                expected_type = (
                    data_type[key].dataType
                    if isinstance(data_type, StructType)
                    else data_type.elementType
                )
                if json_model.matches_type(child, expected_type):
                    yield from find_violations(child_path, child, expected_type)
                elif child is not None:
                    yield child_path, "wrong_type", label(child)

        violation_counts = Counter(
            (file, *row)
            for file, doc in self.objects.items()
            for row in find_violations("", doc, schema.RUN)
        )
        return [(*row, count) for row, count in violation_counts.items()]

    def _strings(self):
        return [
            (file, path, value)
            for file, path, _, value in self.nodes
            if isinstance(value, str)
        ]

    def identifier_catalog(self):
        identifiers = [
            row for row in self._strings() if re.match(r"(?s)[A-Z]+\..", row[2])
        ]
        groups = group_by_key(
            (value, (file, path)) for file, path, value in identifiers
        )
        for value, occurrences in groups.items():
            files, paths = map(set, zip(*occurrences, strict=True))
            yield *value.split(".", 1), len(occurrences), len(files), sorted(paths)

    def path_relationships(self):
        domains = {
            path: set(values) - {""}
            for path, values in group_by_key(row[1:] for row in self._strings()).items()
        }
        for (left_path, left_values), (right_path, right_values) in permutations(
            domains.items(), 2
        ):
            if n_shared := len(left_values & right_values):
                yield left_path, right_path, len(left_values), len(
                    right_values
                ), n_shared, n_shared / len(left_values)

    def sample_documents(self):
        for version, files in group_by_key(
            (self.version(file), file) for file in self.documents
        ).items():
            sample = sorted(
                files, key=lambda file: hashlib.sha256(file.encode()).digest()
            )[:5]
            yield from (
                (file, version, n, len(files), len(files) / len(sample))
                for n, file in enumerate(sample, 1)
            )

    def scalar_counts(self, with_nulls: bool) -> dict[str, Counter]:
        scalars = [
            (path, value)
            for _, path, _, value in self.nodes
            if not isinstance(value, dict | list)
        ]
        path_values = (
            (path, text(value))
            for path, value in scalars
            if with_nulls or value is not None
        )
        return {
            path: Counter(texts) for path, texts in group_by_key(path_values).items()
        }
