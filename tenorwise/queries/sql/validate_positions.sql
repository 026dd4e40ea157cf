-- uses: checked_positions
SELECT position_id, portfolio_id, status FROM checked_positions
