SELECT commodity, count(DISTINCT port_id) AS ports, min(period) AS first_period, max(period) AS last_period,
       sum(tonnes) AS tonnes
FROM port_moves ANTI JOIN (FROM crosswalk WHERE crop IS NOT NULL) USING (commodity)
-- Commodities that are known not to be farm products.
WHERE commodity NOT IN (
    'Adubo', 'Ácido Fosfórico', 'Enxofre', 'Sulfato Dissódico', 'Amônia', 'Amonia', 'Metanol', 'Estireno',
    'Soda Cáustica', 'Óleo Diesel e Gasóleo', 'Sal', 'Óleo Combustível', 'Gasolina', 'Gás Liquefeito de Petróleo',
    'Consumo de Bordo', 'Conteinerizada', 'Solta', 'Granel Líquido', 'Granel Sólido'
)
GROUP BY ALL
