"""Declared column types of the five football tables, in the feeds' order.

Used to type raw CSV input: each known column is cast to its type by header
name; text that does not parse as the declared type becomes NULL.
"""

from __future__ import annotations

TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "competitions": [
        ("competition_id", "string"), ("competition_code", "string"), ("name", "string"),
        ("sub_type", "string"), ("type", "string"), ("country_id", "int"), ("country_name", "string"),
        ("domestic_league_code", "string"), ("confederation", "string"), ("url", "string"),
    ],
    "clubs": [
        ("club_id", "bigint"), ("club_code", "string"), ("name", "string"),
        ("domestic_competition_id", "string"), ("squad_size", "int"), ("average_age", "double"),
        ("foreign_players_number", "int"), ("stadium_name", "string"), ("stadium_seats", "int"),
        ("coach_name", "string"), ("last_season", "int"), ("url", "string"),
    ],
    "players": [
        ("player_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("name", "string"),
        ("last_season", "int"), ("current_club_id", "bigint"), ("player_code", "string"),
        ("country_of_birth", "string"), ("city_of_birth", "string"), ("country_of_citizenship", "string"),
        ("date_of_birth", "date"), ("sub_position", "string"), ("position", "string"), ("foot", "string"),
        ("height_in_cm", "string"), ("market_value_in_eur", "double"),
        ("highest_market_value_in_eur", "double"), ("contract_expiration_date", "date"),
        ("agent_name", "string"), ("url", "string"),
    ],
    "club_games": [
        ("game_id", "bigint"), ("club_id", "bigint"), ("own_goals", "int"), ("own_position", "int"),
        ("own_manager_name", "string"), ("opponent_id", "bigint"), ("opponent_goals", "int"),
        ("opponent_position", "int"), ("opponent_manager_name", "string"), ("hosting", "string"),
        ("is_win", "int"),
    ],
    "appearances": [
        ("appearance_id", "string"), ("game_id", "bigint"), ("player_id", "bigint"),
        ("player_club_id", "bigint"), ("player_current_club_id", "bigint"), ("date", "date"),
        ("player_name", "string"), ("competition_id", "string"), ("yellow_cards", "int"),
        ("red_cards", "int"), ("goals", "int"), ("assists", "int"), ("minutes_played", "int"),
        ("ingested_at", "timestamp"),
    ],
}


def column_names(table: str) -> list[str]:
    return [name for name, _ in TABLE_COLUMNS[table]]
