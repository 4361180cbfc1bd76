SELECT league_code, league_name, country, tier FROM leagues
