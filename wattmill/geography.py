"""Static reference data for the Japanese grid's supply areas and interties."""

# The ten supply areas in display order. All but the last participate in the power exchange.
AREAS = (
    "北海道",
    "東北",
    "東京",
    "中部",
    "北陸",
    "関西",
    "中国",
    "四国",
    "九州",
    "沖縄",
)
MARKET_AREAS = AREAS[:-1]

# Interties as (name, source area, destination area). Positive flow runs from source to destination.
INTERTIES = (
    ("北海道・本州間電力連系設備", "北海道", "東北"),
    ("相馬双葉幹線", "東北", "東京"),
    ("周波数変換設備", "東京", "中部"),
    ("三重東近江線", "中部", "関西"),
    ("南福光連系所・南福光変電所の連系設備", "中部", "北陸"),
    ("北陸フェンス", "中部", "北陸"),
    ("越前嶺南線", "北陸", "関西"),
    ("西播東岡山線・山崎智頭線", "関西", "中国"),
    ("本四連系線", "中国", "四国"),
    ("関門連系線", "中国", "九州"),
    ("阿南紀北直流幹線", "四国", "関西"),
)
