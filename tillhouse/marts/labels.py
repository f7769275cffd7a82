"""Russian column labels used by the reports and dashboards that read the marts."""

from __future__ import annotations

# Column labels for the plan-versus-actual mart. The last one begins with a Latin "C".
MART_LABELS = {
    "region": "Регион",
    "matdirec": "Товарное направление",
    "distr_chan": "Канал сбыта",
    "plan_qty": "Плановое количество",
    "fact_qty": "Фактические количество",
    "pct": "Процент выполнения",
    "bestseller": "Cамый продаваемый товар в регионе",
}

# Column labels for the reporting view.
VIEW_LABELS = {
    "region": "Код региона",
    "region_name": "Текст региона",
    "matdirec": "Товарное направление",
    "distr_chan": "Код канала сбыта",
    "channel_name": "Текст канала сбыта",
    "pct": "Процент выполнения",
    "bestseller": "Код бестселлера",
    "brand": "Код бренда",
    "bestseller_name": "Текст бестселлера",
    "price": "Цена",
}
